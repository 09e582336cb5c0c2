"""Find benchmark passages in training documents by winnowed word fingerprints.

Every run of 13 words that a document shares with a benchmark item is found. Both sides
hash all runs of 8 words and keep the smallest hash of each 6 neighbouring ones
(winnowing), which leaves at least one common hash in any shared run of 13 words. The
kept hashes are joined; each hit fixes how the item lies against the document, and the
two are compared word by word along that line to extend the hit as far as it goes.

Items of fewer than 13 words count as one run of their own length; documents are then
also hashed in runs of that length. All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.common import identity, lower_ascii, materialise, read

SPAN = 13
GRAM = 8
WINDOW = SPAN - GRAM + 1
# Fingerprints of a benchmark up to this many rows (16 bytes each) are sent to every
# executor; those of a larger one are joined by a shuffle.
BROADCAST_ROWS = 500_000

BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and any non-ASCII characters; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAK), "")


def _each(col: str) -> Column:
    """Explode ``col`` to ``_print``, with a NULL row for an empty array.

    A plain explode would make Spark push a test for empty arrays below every step that
    built the array, and so repeat those steps many times over. Joins drop the NULLs.
    """
    return F.explode_outer(col).alias("_print")


def _shifted(col: str, by: int) -> Column:
    return F.slice(F.col(col), by + 1, F.greatest(F.size(col) - by, F.lit(0)))


def _doubled(df: DataFrame, col: str, length: int, pair) -> DataFrame:
    """Fold each ``length`` neighbours of array ``col`` by combining overlapping halves."""
    done = 1
    while done < length:
        step = min(done, length - done)
        df = df.withColumn(col, F.slice(
            F.zip_with(F.col(col), _shifted(col, step), pair), 1, F.greatest(F.size(col) - step, F.lit(0))))
        done += step
    return df


def _hashes(df: DataFrame, length: int, out: str) -> DataFrame:
    """Add ``out``: a hash of every run of ``length`` words of column ``_words``."""
    df = df.withColumn(out, F.transform("_words", lambda w: F.xxhash64(w, F.lit(length))))
    return _doubled(df, out, length, lambda a, b: F.xxhash64(a, b))


def _winnowed(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``_prints``: the winnowed hashes, and all hashes of runs of ``lengths`` words."""
    df = _hashes(df, GRAM, "_prints")
    df = _doubled(df, "_prints", WINDOW, lambda a, b: F.least(a, b))
    df = df.withColumn("_prints", F.array_distinct("_prints"))
    for n in lengths:
        df = _hashes(df, n, "_short").withColumn("_prints", F.array_union("_prints", "_short")).drop("_short")
    return df


def _positions(df: DataFrame, lengths: list[int], keep: list[str]) -> DataFrame:
    """One row for each run of 8 words, and of ``lengths`` words, with place and hash."""
    parts = [_hashes(df, n, "_all").select(*keep, F.posexplode_outer("_all").alias("_at", "_print")).where("_print IS NOT NULL") for n in [GRAM, *lengths]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    keep_identity: bool = False,
) -> DataFrame:
    """One row per document: ``id_col``, n_words, n_hit, n_items, items, contaminated.

    ``n_hit`` counts the words inside any run shared with an item, ``items`` lists the
    items concerned as sorted strings, and ``contaminated`` is true when at least one
    word in 20 is hit. NULL and empty texts have no words and are clean; repeated rows
    each get a row; items with NULL ids share the name ''; an empty benchmark hits nothing.
    ``keep_identity`` adds ``_doc``, which tells documents with equal ids apart.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).withColumn("_doc", identity("_id", "_text"))
    items = materialise(
        benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("_item"), words(lower_ascii(F.col(item_text_col))).alias("_words"))
        .where(F.size("_words") > 0).distinct().withColumn("_item_no", F.xxhash64("_item", "_words")), "items")
    short = [r[0] for r in items.select(F.size("_words").alias("n")).where(F.col("n") < SPAN).distinct().orderBy("n").collect()]

    # Runs of an item to look for: those whose hash survives its own winnowing.
    own = items.where(F.size("_words") >= SPAN)
    runs = _positions(own, [], ["_item_no"]).join(
        _winnowed(own, []).select("_item_no", _each("_prints")).distinct(), ["_item_no", "_print"], "left_semi")
    for n in short:
        runs = runs.unionByName(_hashes(items.where(F.size("_words") == n), n, "_all").select("_item_no", _each("_all"), F.lit(0).alias("_at")))
    runs = materialise(runs.select("_item_no", F.col("_at").alias("_item_at"), "_print"), "runs")
    n_runs = runs.count()

    # Which documents share a fingerprint. Lower case of every alphabet finds a superset. It
    # is taken word by word, as the form of a Greek sigma depends on what stands around it.
    shared = (
        _winnowed(docs.select("_doc", F.transform(words(F.col("_text")), lambda w: F.lower(w)).alias("_words")), short)
        .select("_doc", _each("_prints"))
        .join(_bounded(_lowered(items, short).distinct(), n_runs), "_print", "left_semi")
        .select("_doc").distinct()
    )
    suspects = materialise(
        docs.join(shared, "_doc", "left_semi").dropDuplicates(["_doc"]).select("_doc", words(lower_ascii(F.col("_text"))).alias("_words")), "suspects")

    # How items lie against them: word i of the item meets word i + shift of the document.
    lines = (
        _positions(suspects, short, ["_doc"]).join(_bounded(runs, n_runs), "_print")
        .select("_doc", "_item_no", (F.col("_at") - F.col("_item_at")).alias("_shift")).distinct()
    )
    texts = items.select("_item_no", "_item", F.col("_words").alias("_item_words"))
    hits = _extended(lines.join(_bounded(texts, n_runs), "_item_no").join(suspects, "_doc"))
    per_doc = hits.groupBy("_doc").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("_hit")))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("_item")).alias("items"))

    counted = docs.select("_id", "_doc", F.size(words(F.col("_text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(per_doc, "_doc", "left").select(
        *(["_doc"] if keep_identity else []), F.col("_id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        found.alias("items"), ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def _lowered(items: DataFrame, short: list[int]) -> DataFrame:
    """The items' fingerprints over fully lower-cased words, as documents are searched."""
    lowered = items.withColumn("_words", F.transform("_words", lambda w: F.lower(w)))
    long = _winnowed(lowered.where(F.size("_words") >= SPAN), []).select(_each("_prints"))
    for n in short:
        long = long.unionByName(_hashes(lowered.where(F.size("_words") == n), n, "_all").select(_each("_all")))
    return long


def _extended(lines: DataFrame) -> DataFrame:
    """Compare item and document along each line; keep the places of words in long runs."""
    start = F.greatest(F.col("_shift"), F.lit(0))
    skip = F.greatest(-F.col("_shift"), F.lit(0))
    length = F.least(F.size("_words") - start, F.size("_item_words") - skip)
    run = F.least(F.size("_item_words"), F.lit(SPAN))
    return (
        lines.select("_doc", "_item", start.alias("_start"), run.alias("_run"), F.array_join(F.zip_with(
            F.slice("_words", start + 1, length), F.slice("_item_words", skip + 1, length),
            lambda a, b: F.when(a == b, "1").otherwise("0")), "").alias("_same"))
        .where(F.length("_same") >= F.col("_run"))
        .withColumn("_from", F.filter(
            F.sequence(F.lit(1), F.length("_same") - F.col("_run") + 1),
            lambda i: F.substring(F.col("_same"), i, F.col("_run")) == F.repeat(F.lit("1"), F.col("_run"))))
        .where(F.size("_from") > 0)
        .select("_doc", "_item", F.array_distinct(F.flatten(F.transform(
            "_from", lambda i: F.sequence(F.col("_start") + i, F.col("_start") + i + F.col("_run") - 1)))).alias("_hit"))
    )


def decontaminate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found."""
    found = find_contamination(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents."""
    bad = find_contamination(docs, benchmark, keep_identity=True).where("contaminated").select("_doc").distinct()
    return docs.join(bad, identity("doc_id", "text") == bad["_doc"], "left_anti")
