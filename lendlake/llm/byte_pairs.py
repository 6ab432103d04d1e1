"""Byte-level BPE from a rank file, with merging and decoding done by Spark higher-order functions.

Token ids match those produced by tiktoken without special tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.expressions import let, json_literal
from lendlake.llm.tasks import to_list_array, ship_package, split_batches, sanitise_text
from lendlake.llm.vocabulary import RankedTokens, split_at_merge_boundaries
from lendlake.llm.words import SPLIT_PATTERN, tokenizer_words, utf8_bytes

# Number of text slices (each up to about 4 MB) that share one dictionary of distinct words.
SLICES_PER_BLOCK = 8
# For words of up to this many ids, merging one pair per step is cheaper than finding all occurrences.
SHORT_WORD_LENGTH = 32

_BLOCK_SCHEMA = """words array<struct<ids array<int>, done boolean>>,
    docs array<struct<doc_id long, numbers array<int>>>"""
_SLOT_STRIDE = 257
_POSITION_BITS = 32
_MERGE_PARTITIONS = 32


def encode_byte_pairs(
    docs: DataFrame,
    tokens: RankedTokens,
    *,
    common_words: int = 500_000,
    sampled: int = 40_000,
) -> DataFrame:
    """Return the `doc_id` and token `ids` of each `text`, pre-tokenized with the byte-level pattern.

    Each task dictionary-encodes its documents into a few blocks, which hold the distinct words as
    byte arrays and each text as indices into them. Spark applies the ranked merges to each distinct
    word and reassembles the texts. Joining all words to a global dictionary would shuffle several
    times the corpus size; this approach avoids that shuffle and has no skewed keys to salt.

    Up to `common_words` of the most frequent words in a sample of about `sampled` documents are
    encoded once up front and broadcast, so they are not re-encoded in every block. Long words, such
    as sentences in scripts without spaces, are split at positions that no token spans. Neither
    optimization changes the ids.

    Null or empty text produces no ids, and texts and words are never truncated. Each input row
    produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    get_rank = _build_rank_lookup(tokens)
    byte_ids = np.array([tokens.ids[bytes([byte])] for byte in range(256)], np.int32)
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    common_df = _find_common_words(
        texts.sample(sampled / max(texts.count(), sampled), 0), common_words
    )
    encoded_df = common_df.withColumn(
        "ids", _apply_merges(_initial_merge_state("word", byte_ids), get_rank)
    )
    word_cache = spark.sparkContext.broadcast(encoded_df.toArrow().combine_chunks())
    prefixes = spark.sparkContext.broadcast(tokens.prefixes())

    def split_word(word: str) -> list[str]:
        return split_at_merge_boundaries(word, prefixes.value)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed = (_index_words(batch, split_word) for batch in split_batches(batches))
        while slices := list(islice(indexed, SLICES_PER_BLOCK)):
            yield _build_block(slices, byte_ids, word_cache.value)

    def assemble_documents(merged: Column) -> Column:
        def assemble_document(doc: Column) -> Column:
            ids = F.flatten(F.transform(doc["numbers"], lambda index: merged[index]))
            return F.struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        return F.transform("docs", assemble_document)

    merged_words = F.transform("words", lambda word: _apply_merges(word, get_rank))
    return texts.mapInArrow(to_blocks, _BLOCK_SCHEMA).select(
        F.inline(let(merged_words, assemble_documents))
    )


def decode_byte_pairs(ids: Column | str, tokens: RankedTokens) -> Column:
    """Decode token ids to bytes. Null input returns null, and an unknown id raises an error."""
    return _concat_token_bytes(
        ids, {token_id: token for token, token_id in tokens.ids.items()}
    )


def pack_token_ids(ids: Column | str, tokens: RankedTokens) -> Column:
    """Pack token ids as little-endian unsigned 32-bit integers, the format that trainers read."""
    return _concat_token_bytes(
        ids, {n: n.to_bytes(4, "little") for n in tokens.ids.values()}
    )


def _concat_token_bytes(ids: Column | str, bytes_by_id: dict[int, bytes]) -> Column:
    base64_by_id = {
        token_id: base64.b64encode(data).decode()
        for token_id, data in bytes_by_id.items()
    }
    entries = [base64_by_id.get(token_id) for token_id in range(max(base64_by_id) + 1)]
    # Spark only concatenates an array in one pass if it holds strings. The casts preserve the bytes.
    table = json_literal(entries, "array<binary>").cast("array<string>")

    def get_token_bytes(token_id: Column) -> Column:
        unknown_id_error = F.raise_error(
            F.format_string("No token has the id %s.", token_id)
        )
        return F.coalesce(F.get(table, token_id), unknown_id_error)

    return F.array_join(F.transform(ids, get_token_bytes), "").cast("binary")


def _find_common_words(sample: DataFrame, limit: int) -> DataFrame:
    """Return the short words with the highest document frequency, repartitioned evenly for merging."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(SPLIT_PATTERN), 0))
    return (
        sample.select(F.explode(words).alias("word"))
        .filter(F.octet_length("word") <= SHORT_WORD_LENGTH)
        .groupBy("word")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"))
        .limit(limit)
        .select("word")
        .repartition(
            min(sample.sparkSession.sparkContext.defaultParallelism, _MERGE_PARTITIONS)
        )
    )


def _build_rank_lookup(tokens: RankedTokens) -> Callable[[Column, Column], Column]:
    """Build a lookup from two ids to their merge rank shifted left by `_POSITION_BITS`, or null.

    Spark's map lookup is a linear scan, so the literal is a hash table: an array of very small maps.
    There are more slots than ids, so the slot and the left id uniquely determine the right id.
    """
    slot_mask = (1 << max(tokens.ids.values()).bit_length()) - 1
    slots: list[dict[int, int] | None] = [None] * (slot_mask + 1)
    for pair, rank in tokens.merges.items():
        left, right = map(tokens.ids.get, pair)
        slot = (left * _SLOT_STRIDE + right) & slot_mask
        slots[slot] = (slots[slot] or {}) | {left: rank << _POSITION_BITS}
    ranks = json_literal(slots, "array<map<string, long>>").cast(
        "array<map<int, long>>"
    )
    return lambda left, right: ranks[
        (left * _SLOT_STRIDE + right).bitwiseAND(slot_mask)
    ][left]


def _merge_state(ids: Column, done: bool) -> Column:
    return F.struct(ids.alias("ids"), F.lit(done).alias("done"))


def _initial_merge_state(word_col: str, byte_ids: np.ndarray) -> Column:
    """Build the initial merge state, with one token id per byte of the word."""
    word_bytes = F.split(F.decode(F.col(word_col).cast("binary"), "ISO-8859-1"), "")
    table = json_literal(byte_ids.tolist(), "array<int>")
    return _merge_state(
        F.transform(word_bytes, lambda byte: table[F.ascii(byte)]), False
    )


def _apply_merges(word: Column, get_rank: Callable[[Column, Column], Column]) -> Column:
    """Apply BPE merges to a word, taking the lowest-ranked pair at each step until none remain."""

    def apply_merge(ids: Column, best_pair: Column) -> Column:
        # A merge's rank is also the id of the resulting token.
        token = F.shiftright(best_pair, _POSITION_BITS).cast("int")
        pos = best_pair.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return (
            F.when(best_pair.isNull(), _merge_state(ids, True))
            .when(
                F.size(ids) <= SHORT_WORD_LENGTH,
                _merge_state(_merge_pair_at(ids, pos, token), False),
            )
            .otherwise(_merge_state(_merge_all_occurrences(ids, pos, token), False))
        )

    def merge_step(state: Column, _: Column) -> Column:
        ids = state["ids"]
        # The position is in the low bits, so the minimum is the leftmost pair with the lowest rank.
        ranked_pairs = F.transform(
            F.slice(ids, 2, F.size(ids)),
            lambda right, pos: get_rank(ids[pos], right) + pos,
        )
        merged = let(
            F.array_min(ranked_pairs), lambda best_pair: apply_merge(ids, best_pair)
        )
        return F.when(state["done"], state).otherwise(merged)

    return F.aggregate(word["ids"], word, merge_step, lambda state: state["ids"])


def _merge_pair_at(ids: Column, pos: Column, token: Column) -> Column:
    return F.concat(
        F.slice(ids, 1, pos),
        F.array_repeat(token, 1),
        F.slice(ids, pos + 3, SHORT_WORD_LENGTH),
    )


def _merge_all_occurrences(ids: Column, pos: Column, token: Column) -> Column:
    """Merge every occurrence of a pair, so the number of steps does not grow with word length.

    Ids are marked L at the start of the pair and R at its end. Replacing left to right resolves
    overlaps.
    """

    def mark_left(left: Column, index: Column) -> Column:
        begins_pair = (left == ids[pos]) & (F.get(ids, index + 1) == ids[pos + 1])
        return F.when(begins_pair, "L").otherwise("-")

    def apply_mark(token_id: Column, mark: Column) -> Column:
        return F.when(mark == "L", token).when(mark == "-", token_id)

    marks = F.regexp_replace(F.array_join(F.transform(ids, mark_left), ""), "L.", "LR")
    return F.filter(
        F.zip_with(ids, F.split(marks, ""), apply_mark), lambda x: x.isNotNull()
    )


def _index_words(
    batch: pa.RecordBatch, split_word: Callable[[str], list[str]]
) -> tuple:
    words = tokenizer_words(batch["text"]).cut_up(SHORT_WORD_LENGTH, split_word)
    dict_array = pa.DictionaryArray.from_arrays(words.numbers, words.distinct)
    return batch["doc_id"].to_pylist(), words.offsets, dict_array


def _build_block(
    slices: list[tuple], byte_ids: np.ndarray, word_cache: pa.Table
) -> pa.RecordBatch:
    """Combine several slices into a single row whose documents index into one word dictionary."""
    doc_ids, offsets, words = zip(*slices)
    unified = pa.chunked_array(words).unify_dictionaries().chunks
    docs = pa.concat_arrays(
        pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), to_list_array(doc_offsets, chunk.indices)],
            ["doc_id", "numbers"],
        )
        for ids, doc_offsets, chunk in zip(doc_ids, offsets, unified)
    )
    columns = {
        "words": _build_initial_states(unified[0].dictionary, byte_ids, word_cache),
        "docs": docs,
    }
    return pa.record_batch(
        {name: to_list_array([0, len(rows)], rows) for name, rows in columns.items()}
    )


def _build_initial_states(
    words: pa.Array, byte_ids: np.ndarray, word_cache: pa.Table
) -> pa.StructArray:
    """Build each word's initial state: its byte ids, or its cached token ids with `done` set."""
    data, offsets = utf8_bytes(words)
    unmerged = to_list_array(offsets, byte_ids[data])
    cache_indices = pc.index_in(words, value_set=word_cache["word"].cast(words.type))
    merged = word_cache["ids"].cast(unmerged.type).take(cache_indices).combine_chunks()
    state = pc.coalesce(merged, unmerged), cache_indices.is_valid()
    return pa.StructArray.from_arrays(state, ["ids", "done"])
