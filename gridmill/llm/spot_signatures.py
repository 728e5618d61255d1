"""Document fingerprints from spot signatures: content words that follow very common words.

Running text is full of small words such as "the" or "of"; menus, tables and
other page furniture have few. A signature starts at such an anchor and is the
chain of the next content words, so signatures cover the running text and a
change touches only the few chains it lies in. A fingerprint is the set of a
text's signatures, written as sorted hashes. Two fingerprints are compared by
Jaccard likeness. Sets fall into classes by length, and only sets of the same or
neighbouring classes can be alike enough to be worth intersecting.

Everything is a DataFrame expression; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.llm.tables import table
from gridmill.runtime import new_run_folder, write_and_reload

# Content words in a chain: with its anchor, a signature spans five words.
CHAIN_WORDS = 4
# A likeness below this counts as none, which set lengths alone often settle.
LEAST_LIKENESS = 0.05
# Ids may be null; null counts as the least id.
NO_ID = -(1 << 63)

NO_WORD = r"[^a-z0-9\p{L}\p{M}\p{N}]++"
# Stands for an anchor; no word holds it.
MARK = "#"

# Function words of large European languages, the anchors.
ANCHORS = tuple((
    "a an and are as at be by for from had has have he in is it its not of on or that the they this to was were which with you "
    "au aux ce dans des du elle en est et il la le les ne par pas pour que qui sur un une "
    "als auf auch aus bei das dem den der des die ein eine im ist mit nicht sich sie und von wie zu "
    "al como con de del el es los las lo más no para pero por se su una y "
    "che da di e gli i per si sono ao com do dos não o os uma het een van dat"
).split())


def signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain_words: int = CHAIN_WORDS) -> Column:
    """The signature set of a text: distinct 32-bit hashes, ascending.

    Words are runs of letters, marks and digits, in lower case. The start of the
    text is an anchor too. A text of anchors only, or without any word, has one
    signature, its whole content; an empty or null text has none.
    """
    words = F.split(F.lower(text), NO_WORD)
    # Anchors become marks in front of what follows them.
    marked = F.array_join(F.transform(words, lambda w: F.when((w == "") | w.isin(list(anchors)), MARK).otherwise(w)), " ")
    # Looking ahead takes no characters, so chains may overlap; anchors inside a chain are passed over.
    chain = rf"(?<![^ ]){MARK} (?!{MARK})(?=([^ ]++(?: (?:{MARK} )*+[^ {MARK}]++){{0,{chain_words - 1}}}))"
    chains = F.regexp_extract_all(F.concat(F.lit(f"{MARK} "), marked), F.lit(chain), F.lit(1))
    hashes = F.transform(chains, lambda c: F.hash(F.replace(c, F.lit(f"{MARK} "), F.lit(""))))
    whole = F.filter(F.array(F.hash(text)), lambda _: F.length(text) > 0)
    # A one-element array names the set, so that it is computed once.
    return F.get(F.transform(F.array(F.array_sort(F.array_distinct(hashes))),
                             lambda found: F.when(F.size(found) > 0, found).otherwise(whole)), 0)


def fingerprint_text(found: Column) -> Column:
    """A signature set as text: eight hex digits for each signature."""
    return F.lower(F.array_join(F.transform(found, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def length_class(found: Column, least: float) -> Column:
    """Partition of a set by its length: sets more than one class apart are less alike than ``least``."""
    return F.floor(F.log(F.greatest(F.size(found), F.lit(1))) / F.lit(-math.log(least)))


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard likeness of two signature sets; 0 where it is below ``least``, 1 for two empty sets.

    Two sets are intersected only if their length classes, and then their
    lengths, leave room for ``least``.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    exact = shared / (shorter + longer - shared)
    return (F.when(a == b, F.lit(1.0))
            .when(F.abs(length_class(a, least) - length_class(b, least)) > 1, F.lit(0.0))
            .when(shorter < least * longer, F.lit(0.0))
            .otherwise(F.when(exact >= least, exact).otherwise(F.lit(0.0))))


def following_ids(ids: DataFrame, folder: str) -> DataFrame:
    """(id, following) for each distinct ``id``: the next smaller one; the greatest follows the smallest.

    Ids are sorted in ranges, one task each. Only the borders of the ranges, one
    row for each, are then looked at together.
    """
    ranged = ids.distinct().repartitionByRange("id").select("id", F.spark_partition_id().alias("part"))
    ranged = write_and_reload(ranged, f"{folder}/ranges")
    borders = ranged.groupBy("part").agg(F.max("id").alias("top"))
    below = F.lag("top").over(Window.orderBy("part"))
    borders = borders.select("part", F.coalesce(below, F.max("top").over(Window.partitionBy())).alias("below"))
    inside = F.lag("id").over(Window.partitionBy("part").orderBy("id"))
    return ranged.withColumn("inside", inside).join(borders, "part").select(
        "id", F.coalesce("inside", "below").alias("following"))


def edited_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well fingerprints hold when the last third of each text is overwritten.

    The overwriting text is the start of the following document, in descending
    order of ids (after the last comes the first). Gives the fingerprints before
    and after, and the likeness of the first to the edited text's and to the
    following document's: (doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next).

    A null text counts as empty, a null id as the least id. Repeated rows each
    have a result; of rows that share an id, the one with the smallest text
    start is the one that follows others. An empty table gives no rows.
    """
    folder = new_run_folder(docs.sparkSession, "edited_fingerprints")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text"))
    lengths = write_and_reload(texts.groupBy("id").agg(F.max(F.char_length("text")).alias("n")), f"{folder}/lengths")
    wanted = lengths.join(following_ids(lengths.select("id"), folder), "id").select(
        F.col("id").alias("reader"), F.col("following").alias("id"), F.floor(F.col("n") / 3).cast("int").alias("wanted"))
    # Both joins read one shuffle of the texts with their signatures (the hint keeps Spark from broadcasting here).
    signed = texts.select("id", "text", signatures(F.col("text")).alias("found"))
    # Each document hands its start and its signatures to the one it follows.
    starts = signed.join(wanted.hint("merge"), "id").groupBy(F.col("reader").alias("id")).agg(
        F.min(F.struct(F.expr("left(text, wanted)").alias("start"), "found")).alias("next"))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = signed.join(starts, "id").select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), size.cast("long").alias("n_chars"), "found", F.col("next.found").alias("found_next"),
        F.concat(F.expr("left(text, char_length(text) - floor(char_length(text) / 3))"), F.substring("next.start", F.lit(1), third)).alias("edited"))
    compared = edited.select("*", signatures(F.col("edited")).alias("found_edited"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("found")).alias("fingerprint"), fingerprint_text(F.col("found_edited")).alias("edited_fingerprint"),
        likeness(F.col("found"), F.col("found_edited")).alias("near_edited"),
        likeness(F.col("found"), F.col("found_next")).alias("near_next"))


def documents_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, before and after an edit."""
    return edited_fingerprints(table(spark, folder, "documents"))
