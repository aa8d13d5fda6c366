"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks of
``block_words`` words. A source is drawn as many blocks as its target asks for;
each draw falls into a random output shard, so that the shard's source counts
follow a multinomial law. Draws walk through the source's blocks in a
pseudorandom order of the block numbers, from a new place for each pass, so no
block comes up again before all others of its source have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableflow.llm.shared import SPACE, WORD, saved
from tableflow.session import shuffle_partitions

SWAPS = 24  # rounds of the shuffle of block numbers
WORD_AND_SPACE = f"{WORD}{SPACE}*"


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    Sources in code-point order, null last, have ``weights`` in turn and share
    the total size. A target above ``most`` times its source's size stops there
    and the excess goes to the others by weight. In order of size by weight the
    sources that stop come first, so running sums find the final share.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = by_source.withColumn("weight", F.get(cycle, place % len(weights))).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    share = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shared = ranked.withColumn("share", share).withColumn("open", F.col("limit") > F.col("share") * F.col("weight"))
    final = F.max(F.when(F.col("open"), F.col("share"))).over(everyone)  # the first open source's: later ones take it for stopped
    return shared.select(
        "source", "source_size", F.when(F.col("open"), final * F.col("weight")).otherwise(F.col("limit")).alias("target")
    )


def _shuffled(draw: Column, blocks: Column, *key) -> Column:
    """The ``draw``-th block number of the order that ``key`` names: a permutation of 0 to ``blocks`` - 1.

    A swap-or-not shuffle: each round pairs the numbers up and a hash of the pair
    decides whether its two numbers change places.
    """

    def swap(number: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), blocks) - number, blocks)
        return F.when(F.xxhash64(*key, turn, F.greatest(number, partner)) % 2 == 0, partner).otherwise(number)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), draw % blocks, swap)


def _row_key(doc_id: str, text: str, source: str) -> Column:
    """128 bits that tell rows with different id, text or source apart."""
    return F.struct(F.xxhash64(doc_id, text, source), F.xxhash64(F.lit(1), doc_id, text, source))


def draws(plan: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """All drawn blocks: ``source, pass, block, shard``. ``plan`` has the targets."""
    chunk = 1 << 12
    blocks = F.ceil(F.col("source_size") / block_words)
    counted = (
        plan.where("source_size > 0")
        .withColumn("blocks", blocks)
        .withColumn("drawn", F.round(F.col("target") / (F.col("source_size") / F.col("blocks"))).cast("long"))
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sum("drawn").over(Window.partitionBy()) / shard_blocks)))
        .where("drawn > 0")
    )
    chunks = counted.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("drawn") - 1) / chunk))))
    # The count is named, as Spark would put the few rows of this table into one task before they multiply.
    chunks = chunks.repartition(shuffle_partitions(plan.sparkSession), "source", "chunk")
    each = chunks.withColumn("draw", F.explode(F.sequence(F.col("chunk") * chunk, F.least(F.col("drawn"), (F.col("chunk") + 1) * chunk) - 1)))
    turn = F.floor(F.col("draw") / F.col("blocks"))
    return each.select(
        "source", turn.alias("pass"), _shuffled(F.col("draw"), F.col("blocks"), F.lit(seed), F.col("source"), turn).alias("block"),
        F.pmod(F.xxhash64(F.lit(-seed), "source", "draw"), F.col("shards")).alias("shard"),
    )


def spans(sizes: DataFrame, block_words: int, chunk_rows: int = 50_000) -> DataFrame:
    """Where each document's words lie in its source's blocks: ``row, key, source, block, first_word, words``.

    A source is laid out chunk by chunk. Chunks are small hash groups of
    documents, so that no task has to order a whole source.
    """
    chunks = max(1, -(-sizes.count() // chunk_rows))
    rows = sizes.where("size > 0").withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks)))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "chunk").agg(F.sum("size").alias("held")).withColumn("chunk_start", F.coalesce(F.sum("held").over(before), F.lit(0)))
    inner = Window.partitionBy("source", "chunk").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(F.col("source").alias("_source"), F.col("chunk").alias("_chunk"), "chunk_start")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("chunk") == F.col("_chunk"))
    placed = rows.withColumn("inner", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(starts, same)
    start = F.col("chunk_start") + F.col("inner")
    cut = placed.select("row", "key", "source", "size", start.alias("start")).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    )
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return cut.select("row", "key", "source", "block", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))


def mixed_blocks(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3.0, block_words: int = 64, shard_blocks: int = 4096, seed: int = 17,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Draw the mix. Returns the documents' sizes, the targets, and the drawn spans.

    Sizes are ``row, key, doc_id, source, size``, where ``row`` numbers the rows
    and ``key`` is a hash of id, text and source; spans are ``row, key, source,
    pass, shard, block, first_word, words``. A null text has size 0 and is never
    drawn; a null source is a source of its own. No document is drawn more than
    ``most`` times over, rounded up to whole passes. Equal input gives equal draws.
    """
    sizes = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"), _row_key(doc_id, text, source).alias("key"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    plan = saved(targets(sizes, weights, most), "mix-targets")
    drawn = draws(plan, block_words, shard_blocks, seed).withColumnsRenamed({"source": "_source", "block": "_block"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    # Spark takes the drawn blocks for as small as the targets they are made from, so the join is named here.
    return sizes, plan, spans(sizes, block_words).join(drawn.hint("merge"), same).drop("_source", "_block")


def mix_summary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken``, where ``taken`` counts drawn words with repeats."""
    sizes, plan, drawn = mixed_blocks(docs, doc_id, text, source, **options)
    taken = drawn.groupBy(F.col("row").alias("_row")).agg(F.sum("words").alias("words"))
    plan = plan.withColumnRenamed("source", "_source")
    return (
        sizes.join(taken, F.col("row") == F.col("_row"), "left")
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken"), "source")
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: one row per drawn passage and pass.

    A document drawn whole keeps its text. Of one drawn in part every unbroken
    passage is a row of its own, with its original characters. Rows that repeat id,
    text and source all return what the first of them was drawn for.
    """
    _, _, drawn = mixed_blocks(docs, doc_id, text, source, **options)
    parts = (
        drawn.groupBy("key", "pass", "row")
        .agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("spans"), F.sum("words").alias("taken"))
        .groupBy(F.col("key").alias("_key"), F.col("pass").alias("_pass"))
        .agg(F.min(F.struct("row", "spans", "taken")).alias("_drawn"))
    )

    def extend(passages: Column, span: Column) -> Column:
        last = F.element_at(passages, -1)
        longer = F.struct(last["first_word"].alias("first_word"), (last["words"] + span["words"]).alias("words"))
        follows = (F.size(passages) > 0) & (F.get(passages, F.size(passages) - 1)["first_word"] + F.get(passages, F.size(passages) - 1)["words"] == span["first_word"])
        return F.when(follows, F.concat(F.slice(passages, F.lit(1), F.size(passages) - 1), F.array(longer))).otherwise(F.concat(passages, F.array(span)))

    passages = F.aggregate("_drawn.spans", F.array().cast("array<struct<first_word:bigint,words:bigint>>"), extend)
    # Drawn rows grow with the documents, so they are never broadcast.
    joined = docs.join(parts.hint("merge"), _row_key(doc_id, text, source) == F.col("_key")).withColumn("_passage", F.explode(passages))
    words = F.slice(F.regexp_extract_all(F.col(text), F.lit(WORD_AND_SPACE), F.lit(0)), (F.col("_passage.first_word") + 1).cast("int"), F.col("_passage.words").cast("int"))
    chosen = F.rtrim(F.array_join(words, ""), F.lit(" \t\n\x0b\x0c\r"))
    whole = F.col("_drawn.taken") == F.regexp_count(F.col(text), F.lit(WORD))
    return joined.select(*[(F.when(whole, F.col(c)).otherwise(chosen).alias(c) if c == text else F.col(c)) for c in docs.columns])
