"""Removing passages of several lines that repeat across a corpus.

Texts are cut into chunks where a hash rolling over neighbouring lines says so,
so a passage is cut alike wherever it stands, and chunks that an earlier text
has are taken out whole.  What is left of a passage before its first and behind
its last cut is found by pairs of neighbouring lines.  Everything here is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.components import durable
from jobloom.llm.rows import free_name, quoted

#: Passages with more than this share of all repeats are few enough to be sent to every task.
_COMMON_SHARE = 1 / 1000


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, computed once for each row.

    A generator stands between them and later expressions; else the optimiser
    would put their formulas into every loop that uses them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _written_lines(text: Column) -> Column:
    """The lines of ``text`` that are not blank; ranges of lines count these only."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _chunks(lines: DataFrame, mean_lines: int) -> DataFrame:
    """The content-defined chunks of two lines or more: a new one starts where the hash of a line and its next says so."""
    starts = F.expr(f"""
        concat(array(0), filter(
            sequence(1, size(hashes) - 1),
            i -> i < size(hashes) - 1 AND pmod(xxhash64(hashes[i], get(hashes, i + 1)), {mean_lines}) = 0
        ))""")
    ranges = F.expr("transform(starts, (s, k) -> struct(s AS start, coalesce(get(starts, k + 1), size(hashes)) AS end))")
    cut = _computed_once(lines, starts=starts)
    return _hashed(cut.withColumn("range", F.explode(F.filter(ranges, lambda r: r["end"] - r["start"] >= 2))))


def _pairs(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """All pairs of neighbouring lines but those inside one of ``copies``, which go anyway."""
    inside = F.flatten(F.transform(F.collect_list(F.struct("start", "end")), lambda r: F.sequence(r["start"], r["end"] - 2)))
    known = copies.groupBy("id", "text_hash").agg(inside.alias("inside"))
    starts = "array_except(sequence(0, size(hashes) - 2), coalesce(inside, array()))"
    rows = _computed_once(_join_rows(lines, known, "left"), starts=F.expr(starts))
    return _hashed(rows.withColumn("range", F.explode(F.transform("starts", lambda s: F.struct(s.alias("start"), (s + 2).alias("end"))))))


def _hashed(ranges: DataFrame) -> DataFrame:
    chunk = F.expr("xxhash64(slice(hashes, range.start + 1, range.end - range.start))")
    return ranges.select("id", "text_hash", "range.start", "range.end", chunk.alias("chunk"))


def _repeats(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The chunks that repeat an earlier one, and the first of each kind, as rows like those of ``chunks``."""
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "start", "end")
    firsts = chunks.groupBy("chunk").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    firsts = durable(firsts)
    # A very common passage would fill one task of the join: such passages, a
    # thousand at most, are looked up where their copies are.
    common = F.col("n") >= (firsts.agg(F.sum("n")).first()[0] or 0) * _COMMON_SHARE
    usual, few = firsts.where(~common), F.broadcast(firsts.where(common))
    found = chunks.join(few, "chunk").unionByName(chunks.join(few, "chunk", "left_anti").join(usual, "chunk"))
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    overlaps = same_text & (F.col("start") < F.col("first.end"))
    later = found.where((place > F.col("first")) & ~overlaps).select(chunks.columns)
    return durable(later), firsts.select("first.*", "chunk").select(chunks.columns)


def repeated_chunks(df: DataFrame, id_col: str, text_col: str, mean_lines: int = 4) -> DataFrame:
    """``id``, ``text_hash`` and ``ranges``, the ranges of lines that repeat earlier ones; blank lines don't count.

    Of equal passages, the one in the row of smallest id comes first (then by
    hash of the text, then by line) and is not listed, nor are those that
    overlap it.  Passages of equal hashes but different bytes are not listed.
    """
    text = F.col(quoted(text_col))
    rows = df.select(F.col(quoted(id_col)).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    hashes = F.transform(_written_lines(F.col("text")), lambda line: F.xxhash64(line))
    lines = durable(_computed_once(rows, hashes=hashes).where(F.size("hashes") >= 2).drop("text"))
    copies, first_chunks = _repeats(_chunks(lines, mean_lines))
    pairs, first_pairs = _repeats(_pairs(lines, copies))
    later = copies.union(pairs)
    # Equal hashes are a hint only: the bytes of all repeats and of what they repeat are compared.
    compared = later.union(first_chunks).union(first_pairs)
    by_row = compared.groupBy("id", "text_hash").agg(F.collect_set(F.struct("chunk", "start", "end")).alias("found"))
    different = (
        _computed_once(_join_rows(rows, by_row, "inner"), lines=_written_lines(F.col("text")))
        .select("lines", F.explode("found").alias("c"))
        .select(
            F.col("c.chunk").alias("chunk"),
            F.expr("array_join(slice(lines, c.start + 1, c.end - c.start), '\n')").alias("content"),
        )
        .distinct()
        .groupBy("chunk")
        .agg(F.count("*").alias("contents"))
        .where("contents > 1")
    )
    # There is hardly ever one, so each can meet the repeats of a common passage in as many tasks as there are.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    different = different.select("chunk", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))
    dealt = later.withColumn("task", F.pmod(F.xxhash64("id", "text_hash", "start"), F.lit(tasks)).cast("int"))
    confirmed = dealt.join(different, ["chunk", "task"], "left_anti")
    return confirmed.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def _join_rows(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    same = rows["id"].eqNullSafe(found["found_id"]) & (rows["text_hash"] == found["found_hash"])
    return rows.join(found, same, how).drop("found_id", "found_hash")


def remove_repeated_lines(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = None,
    mean_lines: int = 4,
) -> DataFrame:
    """``df`` with repeated passages of two lines or more taken out of the texts, their first occurrence excepted.

    Blank lines don't count as lines of a passage; those between its lines go
    with it.  Single repeated lines stay, and every line that is taken out stays
    where it came first.  No row is dropped: of a text that only repeats
    others, blank lines are left at most.  Null and empty texts stay as they
    are.  Rows equal in id and text count as one document and stay equal.
    ``removed_col`` names an extra column with the number of lines removed.
    Chunks have ``mean_lines`` lines on average; the result does not depend on it.
    """
    names = {name: free_name([*df.columns, removed_col or ""], f"_{name}") for name in ("id", "text_hash", "ranges")}
    found = repeated_chunks(df, id_col, text_col, mean_lines).withColumnsRenamed(names)
    # Ids, texts and hashes as where bytes are compared: without other columns, one shuffle of the texts serves both.
    others = [c for c in df.columns if c not in (id_col, text_col)]
    own = {name: free_name([*others, *found.columns, removed_col or ""], name) for name in ("id", "text", "text_hash")}
    text = F.col(quoted(text_col))
    keys = [F.col(quoted(id_col)).alias(own["id"]), text.alias(own["text"]), F.xxhash64(text).alias(own["text_hash"])]
    rows = df.select(*keys, *[F.col(quoted(c)) for c in others])
    same = rows[own["id"]].eqNullSafe(found[names["id"]]) & (rows[own["text_hash"]] == found[names["text_hash"]])
    joined = rows.join(found, same, "left")
    text, ranges = F.col(own["text"]), F.col(names["ranges"])
    lines = F.split(text, "\n")
    left = free_name(joined.columns, "_left")
    written = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i)), lambda i: i.isNotNull())
    covered = F.transform(
        ranges, lambda r: F.sequence(F.get(F.col(left)["written"], r["start"]), F.get(F.col(left)["written"], r["end"] - 1))
    )
    joined = _computed_once(joined, **{left: F.when(ranges.isNotNull(), F.struct(lines.alias("lines"), written.alias("written")))})
    lines = F.col(left)["lines"]
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.flatten(covered)), lambda i: F.get(lines, i))
    changed = {id_col: F.col(own["id"]), text_col: F.when(ranges.isNull(), text).otherwise(F.array_join(kept, "\n"))}
    columns = [changed.get(c, F.col(quoted(c))).alias(c) for c in df.columns if c != removed_col]
    if removed_col:
        columns.append(F.when(ranges.isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias(removed_col))
    return joined.select(*columns)
