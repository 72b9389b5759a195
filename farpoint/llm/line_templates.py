"""Drop lines whose template recurs across documents, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.session import shared_dir

#: Keys that are broadcast at most: about 100 MB.
BROADCAST_KEYS = 1 << 20


def drop_recurring_lines(docs: DataFrame, text: str = "text", min_documents: int = 5, leading: int = 3, alike: float = 0.6, shared: float = 0.25, mixed: float = 0.2, mostly: float = 0.5) -> DataFrame:
    """Remove boilerplate lines from the texts; all rows and all other columns stay.

    Numbers are variable fields.  A tree of fixed depth sorts the lines by word
    count and by their first ``leading`` words.  The line that most documents
    have in a leaf is its template, and the leaf's other lines follow it where at
    least ``alike`` of their words agree: the words that differ are variable too.
    Lines of a leaf that this leaves over are grouped by the further words that most
    documents have at the same places, as many as make ``alike`` of the line: each
    group has a template of its own.  A template recurs if documents have its lines at least ``min_documents``
    times, each document's repeats of a line counting once; so does a single line.

    Recurring lines go whatever their share of the text, with one exception: lines
    also recur because whole documents were copied.  If they make up more than ``mostly``
    of a text, and other documents have the text as a whole, they stay for a step that
    compares documents: if all its lines recur, or another document has the same text
    or ``shared`` of the word pairs in its other lines.  Even there those
    lines go that at least ``min_documents`` different texts have beside lines of their
    own, as texts do of which recurring lines are ``mixed`` or less.

    Null texts, empty texts and blank lines stay.  Rows with equal texts count as
    separate documents where not said otherwise.
    """
    shared_dir(docs.sparkSession)
    lines = F.split(_masked(docs[text]), "\n")
    written = F.filter(F.array_distinct(lines), lambda line: F.trim(line) != "")

    leaves = docs.select(F.explode(F.array_distinct(F.transform(written, lambda line: _leaf(line, leading)))).alias("leaf"))
    recurring = leaves.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("leaf")
    found = _having(docs.select(F.explode(written).alias("line")).withColumn("leaf", _leaf(F.col("line"), leading)), recurring)
    found = found.groupBy("leaf", "line").agg(F.count("*").alias("n")).checkpoint()

    templates = found.groupBy("leaf").agg(F.max_by("line", F.struct("n", F.xxhash64("line"))).alias("template"))
    same = F.size(F.filter(F.zip_with(F.split("line", " "), F.split("template", " "), lambda a, b: a == b), lambda equal: equal))
    sorted_in = found.join(templates, "leaf").select("leaf", "line", "n", F.xxhash64("line").alias("hash"), (same >= alike * F.size(F.split("line", " "))).alias("follows"))
    often = sorted_in.where("follows").groupBy("leaf").agg(F.sum("n").alias("total")).where(F.col("total") >= min_documents)
    placed = sorted_in.join(often, "leaf", "left").withColumn("recurs", (F.col("n") >= min_documents) | (F.col("follows") & F.col("total").isNotNull())).checkpoint()
    first = placed.where("recurs").select("hash", F.when(F.col("follows"), F.col("leaf")).otherwise(F.col("hash")).alias("template"))
    dropped = first.union(_further_templates(placed.where("not recurs"), min_documents, leading, alike)).distinct().checkpoint()

    # equal texts lose the same lines, so the text's digest finds them again
    # and an array of one holds the split text, so that it is split only once
    sized = F.transform(F.array(written), lambda split: F.struct(F.length(F.array_join(split, "")).alias("length"), F.transform(split, lambda line: F.struct(F.xxhash64(line).alias("hash"), F.length(line).alias("size"))).alias("lines")))
    hashes = docs.select(_key(docs[text]).alias("key"), F.explode(sized).alias("all")).select("key", "all.length", F.explode("all.lines").alias("line")).select("key", "length", "line.*")
    by_text = hashes.join(dropped, "hash").groupBy("key", "length").agg(F.collect_set(F.struct("hash", "size", "template")).alias("lines")).withColumn("recurring", _size("lines") / F.col("length")).checkpoint()
    mixed = by_text.where(F.col("recurring") <= mixed).select(F.explode(F.array_distinct("lines.template")).alias("template"))
    boilerplate = mixed.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("template")
    unsure = by_text.where(F.col("recurring") > mostly).select("key", "length", "recurring", F.explode("lines").alias("line")).select("key", "length", "recurring", "line.*").join(boilerplate, "template", "left_anti")
    unsure = unsure.groupBy("key", "length", "recurring").agg(F.collect_set(F.struct("hash", "size")).alias("unsure")).where(_size("unsure") > mostly * F.col("length")).checkpoint()
    compared = _having(docs.select(_key(docs[text]).alias("key"), docs[text].alias("text")), unsure.select("key"))
    known = by_text.join(unsure.select("key"), "key", "left_semi").select("key", F.col("lines.hash").alias("recurring"))
    copies = _shared_texts(compared.join(known, "key"), shared).union(unsure.where("recurring = 1").select("key"))
    spared = unsure.join(copies, "key", "left_semi").select("key", F.col("unsure.hash").alias("spared"))
    gone = F.array_except("lines.hash", F.coalesce("spared", F.array().cast("array<bigint>")))
    by_text = by_text.join(spared, "key", "left").select("key", gone.alias("gone"))

    row = docs.select(F.struct("*").alias("row"), _key(docs[text]).alias("key")).join(by_text, "key", "left")
    body = F.col(f"row.`{text}`")
    places = F.zip_with(F.split(body, "\n"), F.split(_masked(body), "\n"), lambda line, masked: F.struct(line.alias("line"), F.array_contains("gone", F.xxhash64(masked)).alias("gone")))
    kept = F.array_join(F.transform(F.filter(places, lambda place: ~place["gone"]), lambda place: place["line"]), "\n")
    final = F.when(F.size("gone") > 0, kept).otherwise(body)
    return row.select(*[final.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def _having(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that have one of the distinct ``keys``; few keys go to the rows, so that no text is shuffled."""
    keys = keys.checkpoint()
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, keys.columns, "left_semi")


def _further_templates(lines: DataFrame, min_documents: int, leading: int, alike: float) -> DataFrame:
    """Hashes of the lines that agree with enough others of their leaf in their commonest words, and their templates."""
    words = F.split("line", " ")
    needed = (F.ceil(alike * F.size(words)) - leading).cast("int")
    further = lines.select("leaf", "hash", "n", needed.alias("needed"), F.posexplode(F.slice(words, leading + 1, F.size(words))).alias("place", "word"))
    common = further.groupBy("leaf", "place", "word").agg(F.sum("n").alias("documents")).where(F.col("documents") >= min_documents)
    by_line = further.join(common, ["leaf", "place", "word"]).groupBy("leaf", "hash", "n", "needed").agg(F.sort_array(F.collect_list(F.struct("documents", "place", "word")), asc=False).alias("words"))
    grouped = by_line.where(F.size("words") >= F.col("needed")).select("hash", "n", F.xxhash64("leaf", F.slice("words", 1, F.col("needed"))).alias("template")).checkpoint()
    often = grouped.groupBy("template").agg(F.sum("n").alias("total")).where(F.col("total") >= min_documents)
    return grouped.join(often, "template", "left_semi").select("hash", "template")


def _size(lines: str) -> Column:
    """Characters of the lines, repeats counting once."""
    return F.aggregate(f"{lines}.size", F.lit(0), lambda total, size: total + size)


def _shared_texts(texts: DataFrame, shared: float, smallest: int = 16) -> DataFrame:
    """Keys of the texts that several rows have or that another text has apart from edits.

    The other text must have ``shared`` of the word pairs that lie outside the
    ``recurring`` lines; pages that have only such lines in common don't.

    Similar texts have some of their smallest pair hashes in common.  Among the
    texts that have such a hash, each is compared with two, which differ from hash
    to hash; so the work grows with the number of texts, also in large groups.
    """
    def pairs_of(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1)))
        return F.array_sort(F.array_distinct(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, 2)))))

    def pairs_in(text: Column) -> Column:
        # the outer transform splits each text only once
        return F.transform(F.array(F.split(F.trim(text), "\\s+")), pairs_of)[0]

    distinct = texts.groupBy("key").agg(F.count("*").alias("rows"), F.first("text").alias("text"), F.first("recurring").alias("recurring"))
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("recurring", F.xxhash64(_masked(line)))), "\n")
    distinct = distinct.select("key", "rows", pairs_in(F.col("text")).alias("pairs"), pairs_in(own).alias("own")).checkpoint()

    members = distinct.where("rows = 1").select("key", "own", F.explode(F.slice("pairs", 1, smallest)).alias("bucket"))
    every = distinct.select("key", F.struct("key", "pairs").alias("text"), F.explode(F.slice("pairs", 1, smallest)).alias("bucket"))
    order = F.xxhash64("bucket", "key")
    centres = every.groupBy("bucket").agg(F.count("*").alias("n"), F.max_by("text", order).alias("last"), F.min_by("text", order).alias("first")).where("n > 1")
    centres = centres.select("bucket", F.explode(F.array("first", "last")).alias("centre")).checkpoint()
    alike = members.join(centres, "bucket").where((F.col("key") != F.col("centre.key")) & (F.size(F.array_intersect("own", "centre.pairs")) >= shared * F.size("own")))
    return distinct.where("rows > 1").select("key").union(alike.select("key")).distinct()


def _masked(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]+", "0")


def _leaf(line: Column, leading: int) -> Column:
    """Word count and first words as one number."""
    return F.xxhash64(F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))), F.substring_index(line, " ", leading))


def _key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("u"), F.xxhash64(F.lit(1), text).alias("v"))
