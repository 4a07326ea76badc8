"""Document fingerprints: sketches that keep every shingle hash below a fixed fraction of the hash range, and all hashes of short texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.llm.tables import id_and_text
# The part of all shingle hashes that a sketch keeps.
FRACTION = 0.25
# A text of up to so many shingles keeps all their hashes too: too few of them may fall below the limit.
SHORT = 64


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """The hashes of a text's five-word shingles, without repeats: ``kept`` below the limit, and ``whole`` with all of them.

    ``whole`` is null for texts of more than SHORT shingles, unless none of
    their hashes is kept. Words end at white space; a text of fewer words keeps
    what its last words give. Because the threshold is the same for all texts,
    what is kept of two texts together is the union of theirs, and how much of
    a short text a very long one contains can be estimated from it.
    """
    limit = int(fraction * (1 << 32)) - (1 << 31)
    after = lambda hashes, n: F.slice(hashes, n + 1, F.greatest(F.size(hashes) - n, F.lit(0)))
    paired = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    # Each step binds its array to a name by transforming an array of one; it would be computed anew for every use otherwise.
    bound = lambda hashes, step: F.transform(F.array(hashes), step)[0]

    def shingles(words: Column) -> Column:
        whole = lambda fours: F.slice(paired(fours, after(words, 4)), 1, F.greatest(F.size(words) - 4, F.lit(1)))
        return bound(paired(words, after(words, 1)), lambda twos: bound(paired(twos, after(twos, 2)), whole))

    hashes = bound(F.transform(F.split(text, r"\s+"), lambda word: F.xxhash64(word)), shingles)
    small = F.transform(hashes, lambda h: F.shiftright(h, 32).cast("int"))
    ordered = lambda some: F.array_sort(F.array_distinct(some))

    def parts(every: Column) -> Column:
        return bound(
            ordered(F.filter(every, lambda h: h < limit)),
            lambda kept: F.struct(kept.alias("kept"), F.when((F.size(every) <= SHORT) | (F.size(kept) == 0), ordered(every)).alias("whole")),
        )

    return bound(small, parts)


def likeness(a: Column, b: Column) -> Column:
    """How much of the smaller text's shingles the other one contains, 0 to 1.

    Exact for two short texts, else estimated from the kept hashes. 0 if one
    text is long and nothing is kept of the other: no shared shingle is known.
    """
    contained = lambda x, y: F.try_divide(F.size(F.array_intersect(x, y)), F.least(F.size(x), F.size(y)))
    found = F.when(a["whole"].isNotNull() & b["whole"].isNotNull(), contained(a["whole"], b["whole"])).otherwise(contained(a["kept"], b["kept"]))
    return F.coalesce(found, F.lit(0.0))


def as_text(sketch_: Column) -> Column:
    """A sketch as text: all hashes of a short text, the kept ones of a long one, joined by commas."""
    return F.array_join(F.coalesce(sketch_["whole"], sketch_["kept"]).cast("array<string>"), ",")


def fingerprint_documents(docs: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``sketch`` of every document."""
    return id_and_text(docs).withColumn("sketch", sketch(F.col("text"), fraction))
