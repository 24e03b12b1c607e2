"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly, with DataFrame operations only.

This is an exact set-similarity join. The words of a line are ordered from the rarest to the most frequent, so two
similar lines share a word among their first few, the prefix. Lines that do are compared if the places of that word
leave enough room for the overlap, and if sketches of the lines, 128 bits each, differ in no more bits than similar
lines can differ in words. That settles nearly all pairs inside the join; the full word sets decide on the rest.

Lines with equal word sets count once. Lines that share a word are first compared with the earliest of them only,
which settles large groups of variants at one comparison each; the lines left over are compared with all earlier
ones that they share a word with.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import discard, stored

BUCKETS_LOG2 = 17  # places to keep how frequent words are, for any corpus

SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _words(line: Column) -> Column:
    """Hashes of the white-space-separated words of a line, in lower case."""
    return F.array_remove(F.transform(F.split(F.lower(line), SPACE), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def _rarity(docs: DataFrame) -> Column:
    """How frequent words are, by the leading bits of their hash: the logarithm of the largest count among the words
    that share them."""
    # The outer form of explode: the other one evaluates its argument once more, to leave out empty arrays.
    words = docs.select(F.explode_outer(F.split(F.lower("text"), SPACE)).alias("word")).where("word <> ''")
    counts = words.select(F.xxhash64("word").alias("word")).groupBy("word").count()
    bucket = F.shiftrightunsigned("word", 64 - BUCKETS_LOG2)
    classes = [0] * (1 << BUCKETS_LOG2)
    for row in counts.groupBy(bucket.alias("bucket")).agg(F.max("count").alias("n")).collect():  # one row for each place
        classes[row.bucket] = row.n.bit_length()
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<int>")


def _ordered(line: Column, rarity: Column) -> Column:
    """The distinct words of a line from the rarest on, as numbers that sort that way."""
    frequency = lambda w: F.get(rarity, F.shiftrightunsigned(w, 64 - BUCKETS_LOG2).cast("int")).cast("long")
    code = lambda w: F.shiftleft(frequency(w), 57).bitwiseOR(w.bitwiseAND(F.lit((1 << 57) - 1)))
    return F.sort_array(F.array_distinct(F.transform(_words(line), code)))


def _overlap(size_a: Column, size_b: Column, percent: int) -> Column:
    """How many words two lines of these sizes must share."""
    return F.ceil((size_a + size_b) * percent / (100 + percent) - 1e-9)


def _confirmed(pairs: DataFrame, docs: DataFrame, rarity: Column, percent: int, made: list[str]) -> DataFrame:
    """The later lines (doc, line) of the pairs (a, b) of lines whose word sets are similar enough."""
    wanted = pairs.select("a.*").union(pairs.select("b.*")).distinct().groupBy("doc").agg(F.collect_list("line").alias("lines"))
    texts = docs.select(F.col("doc_id").alias("doc"), F.split("text", "\n").alias("all")).join(wanted, "doc")
    lines = texts.select("doc", "all", F.explode("lines").alias("line"))
    full = stored(lines.select(F.struct("doc", "line").alias("at"), _ordered(F.get("all", "line"), rarity).alias("words")), "line-words", made)
    both = pairs.join(full.toDF("a", "words_a"), "a").join(full.toDF("b", "words_b"), "b")
    same = F.size(F.array_intersect("words_a", "words_b"))
    return both.where(same * 100 >= (F.size("words_a") + F.size("words_b") - same) * percent).select("b.*").distinct()


def _sketch(words: Column) -> list[Column]:
    """128 bits in two numbers: each word turns one of them over, so lines differ in at least as many words as bits."""
    half = lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(1).cast("long"))
    bit = lambda on, w: F.call_function("shiftleft", on, w.bitwiseAND(F.lit(63).cast("long")).cast("int"))
    zero = F.lit(0).cast("long")
    return [
        F.aggregate(words, zero, lambda bits, w: bits.bitwiseXOR(bit(half(w), w))),
        F.aggregate(words, zero, lambda bits, w: bits.bitwiseXOR(bit(1 - half(w), w))),
    ]


def _close(x: Callable[[str], Column], y: Callable[[str], Column], percent: int) -> Column:
    """Whether lines that share a word can be similar: by the place of the word in them, and by their sketches."""
    size_x, size_y = F.abs(x("size")), F.abs(y("size"))
    needed = _overlap(size_x, size_y, percent)
    room = F.least(size_x - x("pos"), size_y - y("pos"))
    apart = F.bit_count(x("bits1").bitwiseXOR(y("bits1"))) + F.bit_count(x("bits2").bitwiseXOR(y("bits2")))
    return (room >= needed) & (apart <= size_x + size_y - 2 * needed)


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc and line (from 0) of every line of ``docs`` (doc_id, text) that is similar to an earlier one.

    Lines are similar if ``percent`` of all words in either are in both. Earlier means a smaller doc_id, or a smaller
    line number in the same document; the earlier line may itself repeat another. Lines without words never count.
    """
    docs, made, spark = docs.select("doc_id", "text").where("doc_id is not null and text is not null"), [], docs.sparkSession
    rarity = _rarity(docs)
    split = docs.select(F.col("doc_id").alias("doc"), F.posexplode_outer(F.split("text", "\n")).alias("line", "text"))
    worded = split.select("doc", "line", _ordered(F.col("text"), rarity).alias("words"))
    size = F.size("words")
    # Half as many bits do for the prefix: words that collide only add candidates.
    prefix = F.transform(F.slice("words", F.lit(1), size - F.ceil(size * percent / 100 - 1e-9).cast("int") + 1), lambda w: F.hash(w))
    bits = [x.alias(f"bits{i}") for i, x in enumerate(_sketch(F.col("words")), start=1)]
    hashes = F.xxhash64("words").alias("h1"), F.xxhash64("words", F.lit(1)).alias("h2")
    whole: list[str] = []
    lines = stored(worded.select("doc", "line", size.alias("size"), *hashes, *bits, prefix.alias("prefix")), "lines", whole).where("size > 0")

    # Equal lines have equal prefixes, so any of them serves.
    same = [F.first(c).alias(c) for c in ("size", "bits1", "bits2", "prefix")]
    classes = stored(lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "line")).alias("at"), *same), "distinct-lines", made)
    firsts = classes.where("n > 1").select("h1", "h2", "at")
    copies = stored(lines.select("h1", "h2", "doc", "line").join(firsts, ["h1", "h2"]).where(F.struct("doc", "line") != F.col("at")).select("doc", "line"), "line-copies", made)
    discard(spark, whole)

    # Lines of fewer words are similar only if they are equal.
    least = -(-percent // (100 - percent))
    plain = ["doc", "line", "size", "bits1", "bits2"]
    distinct = classes.where(F.col("size") >= least).select("at.*", *plain[2:], "prefix")
    pair = lambda x, y: [F.struct(*(at(c).alias(c) for c in plain[:2])).alias(name) for at, name in ((x, "a"), (y, "b"))]

    index = distinct.select(*plain, F.posexplode("prefix").alias("pos", "word"))
    order = Window.partitionBy("word").orderBy("doc", "line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(F.struct(*plain, "pos")).over(order).alias("first")
    earliest, own = (lambda c: F.col(f"first.{c}")), F.col
    later = (earliest("doc") < own("doc")) | ((earliest("doc") == own("doc")) & (earliest("line") < own("line")))
    nearest = stored(index.select("*", first).where(later & _close(earliest, own, percent)).select(*pair(earliest, own)).distinct(), "line-pairs", made)
    settled = stored(_confirmed(nearest, docs, rarity, percent, made), "similar-lines", made)

    # Settled lines stay as earlier ones that others can be similar to. Their size gets a minus as a mark, which leaves
    # both sides of the join alike, so that Spark shuffles the index once.
    marked = distinct.join(settled.withColumn("settled", F.lit(-1)), ["doc", "line"], "left")
    signed = marked.withColumn("size", F.col("size") * F.coalesce("settled", F.lit(1)))
    index = signed.select(*plain, F.posexplode("prefix").alias("pos", "word"))
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    later = (x("doc") < y("doc")) | ((x("doc") == y("doc")) & (x("line") < y("line")))
    both = index.alias("x").join(index.alias("y"), (x("word") == y("word")) & later & F.when(y("size") > 0, _close(x, y, percent)))
    rest = both.select(*pair(x, y)).distinct()
    others = _confirmed(stored(rest, "line-pairs", made), docs, rarity, percent, made)
    found = stored(copies.union(settled).union(others).distinct(), "repeated-lines")
    discard(spark, made)
    return found


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines of ``repeated_lines`` in text, and with n_lines and n_removed.

    A null text stays null and has no lines. Rows that repeat an id lose the same lines; a row without an id loses none.
    """
    gone = repeated_lines(docs, percent).groupBy(F.col("doc").alias("_doc")).agg(F.sort_array(F.collect_list("line")).alias("_gone"))
    both = docs.join(gone, docs["doc_id"] == gone["_doc"], "left").withColumn("_lines", F.split(docs["text"], "\n"))
    # The stretches between removed lines, each taken as a whole.
    begin = F.concat(F.array(F.lit(0)), F.transform("_gone", lambda i: i + 1))
    end = F.concat("_gone", F.array(F.size("_lines")))
    kept = F.flatten(F.zip_with(begin, end, lambda a, b: F.slice("_lines", a + 1, F.greatest(b - a, F.lit(0)))))
    text = F.when(F.col("_gone").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return both.select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns),
        F.coalesce(F.when(docs["text"].isNotNull(), F.size("_lines")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def lines_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_lines, n_removed and the text that is left."""
    return without_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")
