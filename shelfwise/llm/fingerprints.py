"""Document fingerprints by one-permutation MinHash, in built-in functions only.

Each five-word shingle is hashed once. The hash's high bits choose a bin, and a
bin keeps its smallest hash. Empty bins borrow from a filled bin that a second
hash picks, so that equal borrowing means equal content. A fingerprint holds
eight bits per bin; likeness is the share of equal bins, corrected for those
that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import WORD, read_documents, stored, text_or_empty

SHINGLE_WORDS = 5
BINS = 256
# Bins that an empty bin tries before it looks at all filled ones.
PROBES = 4
_LOW_BITS = (1 << 56) - 1


def _bin(hashed: Column) -> Column:
    return F.shiftright(hashed, 56)


def _is_empty(kept: Column) -> Column:
    return kept.bitwiseAND(F.lit(_LOW_BITS)) == F.lit(_LOW_BITS)


def with_marks(docs: DataFrame, text: str, out: str) -> DataFrame:
    """``docs`` with ``out``: the fingerprint of column ``text`` as 256 small numbers.

    Texts with fewer than five words are one shingle; a text without words has
    all marks 0.
    """
    # Each step is a column of its own, so that Spark computes it once per row.
    words = docs.withColumn("_words", F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))

    def shingle(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *[F.get("_words", at + i) for i in range(1, SHINGLE_WORDS)])

    every = F.slice(F.transform("_words", shingle), 1, F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(1)))
    # One largest hash per bin stands for "empty" and loses against any shingle.
    empty = F.array(*[F.lit((b << 56) | _LOW_BITS) for b in range(-BINS // 2, BINS // 2)])
    hashes = words.withColumn("_hashes", F.sort_array(F.concat(every, empty)))
    first = F.filter("_hashes", lambda x, i: (i == 0) | (_bin(x) != _bin(F.get("_hashes", i - 1))))
    kept = hashes.withColumn("_kept", F.transform(first, lambda x: F.when(~_is_empty(x), x)))
    kept = kept.withColumn("_filled", F.array_compact("_kept"))

    def mark(own: Column, at: Column) -> Column:
        tried = [F.pmod(F.xxhash64(F.lit(probe), at), F.lit(BINS)).cast("int") for probe in range(PROBES)]
        nearest = F.array_min(F.transform("_filled", lambda x: F.struct(F.xxhash64(_bin(x), at), x.alias("x"))))
        value = F.coalesce(own, *[F.get("_kept", place) for place in tried], nearest["x"])
        return (F.xxhash64(value, at).bitwiseAND(F.lit(255)) - 128).cast("byte")

    marks = F.when(F.size("_filled") > 0, F.transform("_kept", mark))
    marks = marks.otherwise(F.array_repeat(F.lit(0).cast("byte"), BINS))
    return kept.withColumn(out, marks).drop("_words", "_hashes", "_kept", "_filled")


def packed(marks: str) -> Column:
    """The fingerprint as text, two hexadecimal digits per bin."""
    digits = F.array(*[F.lit(f"{i:02x}") for i in range(256)])
    return F.array_join(F.transform(marks, lambda m: F.get(digits, m.cast("int") + 128)), "")


def likeness(left: str, right: str) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, 0 to 1."""
    equal = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / float(BINS)
    return F.greatest(F.lit(0.0), (equal - 1 / 256) / (1 - 1 / 256))


def with_next(rows: DataFrame) -> DataFrame:
    """``rows`` (unique in ``id`` and ``hash``) with ``next_id`` and ``next_hash``, those of
    the next row by falling ``id``; the last row gets the first.

    Rows are dealt out by ranges and looked up within each; only each range's
    first row is passed on to the range before it.
    """
    order = [F.col("id").desc(), F.col("hash").desc()]
    ranged = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ordered")
    key = F.struct("id", "hash")
    firsts = ranged.groupBy("range").agg(F.max(key).alias("first"))
    # One row per range.
    following = Window.orderBy("range")
    start = F.first("first").over(following.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(following), start).alias("across"))
    within = F.lead(key).over(Window.partitionBy("range").orderBy(*order))
    found = ranged.withColumn("within", within).join(firsts, "range").withColumn("next", F.coalesce("within", "across"))
    return found.select(*rows.columns, F.col("next.id").alias("next_id"), F.col("next.hash").alias("next_hash"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited text, and compare.

    In the edited text the last third of the code points gives way to as many
    from the start of the next document by falling ``doc_id`` (after the last
    comes the first). A null text is empty; null ids come last. Rows equal in
    id and text count as one document in that order and each get its result.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    # The smallest number stands for a null id, so that ids can be compared.
    smallest = F.lit(-(1 << 63))
    texts = docs.select("doc_id", text_or_empty().alias("text")).select(
        F.coalesce(F.col("doc_id").cast("long"), smallest).alias("id"), F.xxhash64("text").alias("hash"), "text"
    )
    marked = with_marks(texts.withColumn("n_chars", F.length("text")), "text", "marks")
    marked = stored(marked.select("id", "hash", "n_chars", "marks"), "fingerprints")
    ordered = with_next(marked.select("id", "hash", F.floor(F.col("n_chars") / 3).cast("int").alias("cut")).distinct())
    ordered = stored(ordered, "neighbours")
    marks = marked.select("id", "hash", "marks").dropDuplicates(["id", "hash"])

    # Each document hands the start of its text and its marks to the one before it.
    before = ordered.select(
        F.col("next_id").alias("id"), F.col("next_hash").alias("hash"), "cut",
        F.col("id").alias("to_id"), F.col("hash").alias("to_hash"),
    )
    handed = texts.join(before, ["id", "hash"]).join(marks, ["id", "hash"])
    handed = handed.select(
        F.col("to_id").alias("id"), F.col("to_hash").alias("hash"), "cut",
        F.left("text", F.col("cut")).alias("start"), F.col("marks").alias("next_marks"),
    ).dropDuplicates(["id", "hash"])
    edited = texts.join(handed, ["id", "hash"]).join(marks, ["id", "hash"]).select(
        F.nullif("id", smallest).alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.concat(F.left("text", F.length("text") - F.col("cut")), "start").alias("edited"),
        "marks",
        "next_marks",
    )
    return with_marks(edited, "edited", "edited_marks").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        packed("marks").alias("fingerprint"),
        packed("edited_marks").alias("edited_fingerprint"),
        likeness("marks", "edited_marks").alias("near_edited"),
        likeness("marks", "next_marks").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of ``folder``, of their edits, and how near they are."""
    return compare_with_edits(read_documents(spark, folder))
