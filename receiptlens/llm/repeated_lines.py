"""Lines that recur across documents, found with a fixed-depth template tree.

Lines are first counted by a hash of their text, which finds those that recur
word for word.  For the others the number of tokens and the leading tokens lead
to a leaf of the tree; only leaves with several lines are looked into.  A
leaf's most frequent line is a template.  Lines whose tokens mostly equal the
template's belong to it, the tokens that differ being variable.  Numbers are
variable too, but half of a line's tokens must be equal words, so that tables of
numbers are never taken for each other.  The most frequent of the lines left is
the next template, and so on.  A template that occurs in several documents stays
only in the one with the smallest doc_id.

Lines left after a leaf's first template are compared only where they can be
alike: if at most k tokens differ, one of k + 1 parts of the line is the same.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.llm.texts import documents, free_names
from receiptlens.session import ensure_checkpoint_dir

#: Shorter lines have no variable tokens; they recur by their exact text.
LEAST_TOKENS = 5
LEADING_TOKENS = 2
SIMILAR, SAME_WORDS = 0.75, 0.5
#: A part that more lines hold says little.
LEADERS = 16
#: In the first round lines are compared with the most frequent one that has the same part; every round takes ``MORE`` times as many.
MORE = 4
#: Bits that mark the lines looked into; 8 MB in all.
MARKS = 1 << 26
#: A character of a script that is written without blanks is a token.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _lines(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """The ``keep`` columns, ``place``, ``line`` (a hash) and ``text`` of every line that is not blank."""
    lines = docs.select(*keep, F.posexplode(F.split("text", "\n")).alias("place", "text"))
    trimmed = lines.withColumn("text", F.expr(r"btrim(text, ' \t\r\f\u000b')")).where("text != ''")
    return trimmed.withColumn("line", F.xxhash64("text"))


def _spaced() -> Column:
    """The text with one blank between any two tokens of scripts that have three bytes for most characters."""
    apart = F.regexp_replace(F.btrim(F.regexp_replace("text", UNSPACED, " $1 ")), " +", " ")
    return F.when(F.octet_length("text") > 2 * F.char_length("text"), apart).otherwise(F.col("text"))


def _leaf() -> Column:
    """Number of tokens and leading tokens of ``spaced``, as one number; NULL for short lines."""
    tokens = F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "), F.lit(""))) + 1
    leading = F.regexp_replace(F.substring_index("spaced", " ", LEADING_TOKENS), "[0-9]+", "0")
    return F.when(tokens >= LEAST_TOKENS, F.xxhash64(tokens, leading))


def _sifted(rows: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key is among the wanted ones, and few others, so that the rest need not be sent to be joined.

    The wanted keys are marked in a bitmap whose size does not depend on their number.
    """
    spot = F.pmod(F.xxhash64(*key), F.lit(MARKS)).alias("spot")
    marks = wanted.select(spot).groupBy(F.bitmap_bucket_number("spot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("marks"))
    found = rows.select("*", spot).withColumn("bucket", F.bitmap_bucket_number("spot")).withColumn("bit", F.bitmap_bit_position("spot"))
    marked = F.expr("getbit(cast(conv(hex(substring(marks, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) = 1")
    return found.join(F.broadcast(marks), "bucket").where(marked).select(*rows.columns)


def _alike(a: str, b: str) -> Column:
    same = f"filter(zip_with({a}, {b}, (x, y) -> if(x = y, x, NULL)), x -> x IS NOT NULL)"
    return F.expr(f"size({same}) >= {SIMILAR} * size({a}) AND size(filter({same}, x -> x % 2 != 0)) >= {SAME_WORDS} * size({a})")


def _tokens() -> Column:
    """The tokens of a text as numbers, odd for those with a letter, with all numbers alike."""
    masked = F.split(F.regexp_replace(_spaced(), "[0-9]+", "0"), " ")
    return F.transform(masked, lambda t: F.hash(t).bitwiseAND(F.lit(-2)) + F.when(t.rlike(r"\p{L}"), 1).otherwise(0))


def _shared_parts(lines: DataFrame) -> DataFrame:
    """``line``, ``n`` and ``part``: lines that are alike have a part in common.

    A part that very many lines hold says little.  Its lines are told apart by
    their single tokens: lines that are alike share a rare one, unless nearly
    all tokens of a line are frequent there; only such lines keep the part.
    """
    differing = f"cast(floor(size(tokens) * (1 - {SIMILAR})) as int)"
    parts, rest = f"({differing} + 1)", f"(size(tokens) - {LEADING_TOKENS})"
    keyed = lines.select("line", "n", F.expr(f"""explode(transform(sequence(0, {parts} - 1), k -> xxhash64(leaf, k, slice(tokens,
        cast(floor(k * {rest} / {parts}) as int) + {LEADING_TOKENS + 1},
        cast(floor((k + 1) * {rest} / {parts}) - floor(k * {rest} / {parts}) as int)))))""").alias("part"))
    sizes = keyed.groupBy("part").agg(F.count("*").alias("lines")).where("lines > 1")
    shared = keyed.join(sizes, "part").checkpoint()
    tokens = (shared.where(F.col("lines") > LEADERS).select("line", "n", "part").join(lines.select("line", "tokens"), "line")
              .select("line", "n", "part", F.expr(f"size(tokens) - {differing}").alias("equal"), F.posexplode("tokens"))
              .select("line", "n", "part", "equal", F.xxhash64("part", "pos", "col").alias("token")))
    held = tokens.join(tokens.groupBy("token").agg(F.count("*").alias("lines")).where("lines > 1"), "token").checkpoint()
    frequent = held.where(F.col("lines") > LEADERS).groupBy("line", "n", "part", "equal").agg(F.count("*").alias("tokens")).where("tokens >= equal")
    return (shared.where(F.col("lines") <= LEADERS).select("line", "n", "part")
            .unionByName(held.where(F.col("lines") <= LEADERS).select("line", "n", F.col("token").alias("part")))
            .unionByName(frequent.select("line", "n", "part")))


def _meetings(keyed: DataFrame, leaders: DataFrame) -> DataFrame:
    """``line`` and ``template`` wherever a more frequent leader has a part of the line, and its ``uses``."""
    above = leaders.select("part", F.col("line").alias("template"), F.col("n").alias("uses"))
    return keyed.join(above, "part").where("struct(uses, template) > struct(n, line)").select("line", "template", "uses").distinct()


def _further_templates(lines: DataFrame) -> DataFrame:
    """``line`` and ``template`` of the lines that belong to another one, the most frequent lines being templates first.

    In every round those lines become templates that no more frequent line can
    claim; they and the lines they gain leave.  It ends when no two lines are
    left that could be alike.
    """
    keyed, leaders_at_once, found = _shared_parts(lines), 1, []
    while True:
        shared = keyed.groupBy("part").agg(F.count("*").alias("lines")).where("lines > 1").select("part")
        keyed = keyed.join(shared, "part").checkpoint()
        if keyed.isEmpty():
            break
        order = Window.partitionBy("part").orderBy(F.desc("n"), F.desc("line"))
        leaders = keyed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= leaders_at_once)
        pairs = (_meetings(keyed, leaders).join(lines.select("line", "tokens"), "line")
                 .join(lines.select(F.col("line").alias("template"), F.col("tokens").alias("others")), "template")
                 .where(_alike("tokens", "others")).select("line", "template", "uses").checkpoint())
        # A line that does not lead all its parts has not met every line above it.
        leading = leaders.groupBy("line").agg(F.count("*").alias("led")).join(keyed.groupBy("line").agg(F.count("*").alias("all")), "line")
        ready = leading.where("led = all").select("line").join(pairs, "line", "left_anti").checkpoint()
        gained = (pairs.join(ready.withColumnRenamed("line", "template"), "template")
                  .groupBy("line").agg(F.max(F.struct("uses", "template")).alias("best")).select("line", "best.template").checkpoint())
        found.append(gained)
        keyed = keyed.join(ready.unionByName(gained.select("line")), "line", "left_anti")
        leaders_at_once *= MORE
    return reduce(DataFrame.unionByName, found) if found else lines.select("line", F.col("line").alias("template")).limit(0)


def templates(docs: DataFrame) -> DataFrame:
    """``line`` (hash of a line) and ``keeper``, for every line of a recurring template."""
    known = docs.where("doc_id IS NOT NULL")
    text_hash = F.xxhash64("text").alias("text_hash")
    leaves = _lines(known, "doc_id", text_hash).withColumn("spaced", _spaced()).withColumn("leaf", _leaf())
    counted = leaves.groupBy("line", "leaf").agg(
        F.min(F.struct("doc_id", "text_hash", "place")).alias("at"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    distinct = counted.select("line", "leaf", "at.*", "last", "n").checkpoint()
    crowded = distinct.where("leaf IS NOT NULL").groupBy("leaf").agg(F.count("*").alias("lines")).where("lines > 1").select("leaf")
    # The tokens of a line are fetched from where it stands first.
    wanted = distinct.join(crowded, "leaf").withColumnRenamed("doc_id", "first")
    place = ["first", "text_hash", "place"]
    texts = _lines(known, F.col("doc_id").alias("first"), text_hash).drop("line")
    found = _sifted(texts, wanted, place).select(*place, _tokens().alias("tokens"))
    full = found.join(wanted, place).select("leaf", "line", "first", "last", "n", "tokens").dropDuplicates(["line"]).checkpoint()
    usual = full.groupBy("leaf").agg(F.max_by(F.struct("line", "tokens"), F.struct("n", "line")).alias("usual"))
    met = full.join(usual, "leaf").select("leaf", "line", "tokens", "n", F.col("usual.line").alias("template"),
                                          _alike("tokens", "usual.tokens").alias("alike")).checkpoint()
    belongs = met.where("alike AND line != template").select("line", "template").unionByName(
        _further_templates(met.where("NOT alike AND line != template")))
    grouped = belongs.unionByName(belongs.select(F.col("template").alias("line"), "template").distinct()).checkpoint()
    members = full.select("line", "first", "last").join(grouped, "line")
    spread = members.groupBy("template").agg(F.min("first").alias("keeper"), F.max("last").alias("latest")).where("keeper < latest")
    alone = distinct.where("doc_id < last").select("line", F.col("doc_id").alias("keeper")).join(grouped, "line", "left_anti")
    return members.join(spread, "template").select("line", "keeper").unionByName(alone)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines whose template an earlier document holds; other columns stay as they are.

    NULL texts stay NULL, and rows with a NULL doc_id keep all their lines.
    Repeats inside one document are not touched, nor are repeated rows of one
    doc_id compared with each other.  Of equally frequent lines the one with the
    greater hash is the template.  A document may end up with an empty text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gone_id, gone_text, gone = free_names(docs, "gone_id", "gone_text", "gone")
    lines = _lines(docs.where("doc_id IS NOT NULL"), F.col("doc_id").alias(gone_id), F.xxhash64("text").alias(gone_text)).drop("text")
    hits = lines.join(templates(docs), "line").where(F.col(gone_id) != F.col("keeper"))
    dropped = hits.groupBy(gone_id, gone_text).agg(F.array_sort(F.collect_set("place")).alias(gone))
    joined = docs.join(dropped, (F.col("doc_id") == F.col(gone_id)) & (F.xxhash64("text") == F.col(gone_text)), "left")
    # What stands between two dropped lines is taken as a whole; the array of lines is bound once.
    left = F.expr(f"""array_join(transform(array(struct(split(text, '\n') AS all, concat(array(-1), `{gone}`, array(size(split(text, '\n')))) AS cuts)),
        t -> flatten(transform(sequence(1, size(t.cuts) - 1), i -> slice(t.all, t.cuts[i - 1] + 2, t.cuts[i] - t.cuts[i - 1] - 1))))[0], '\n')""")
    return joined.withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(left)).select(*docs.columns)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id and the text that remains of every document."""
    return without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
