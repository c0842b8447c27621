"""Alignment of two tokenizers: which tokens of one stand where which of the other do.

A text is encoded by a byte-level vocabulary (A) and by a SentencePiece vocabulary (B).
Byte positions at which tokens of both end cut the text into groups; every A token of a
group is linked with every B token of it.  Over all documents, each pair of ids counts
the documents that link it, so that a token's usual counterpart stands out.

The work runs on Arrow columns.  The token lists of many documents are flattened, their
byte lengths summed up within each document, and the ends joined on document and position.
Tokens that are alone with their counterpart pair up at once; larger groups are reduced to
distinct ids before they are joined, so a long stretch without a common end stays small.
Counts of pairs are summed per task, then by Spark.

Defined results for odd input: a null or empty text has no tokens, nor has one that either
vocabulary cannot spell out again byte by byte, such as one that holds the sign U+2581;
repeated rows are documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.byte_bpe import Codec, PieceCache
from rillet.llm.tables import bounded, written

#: Bytes of text aligned at a time, and id pairs counted before a task hands them on.
SLICE, COUNTED = 1_500_000, 2_000_000
#: Counted id pairs that are broadcast; more are joined by shuffle.
MOST_PAIRS = 4_000_000

_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>"


class Pieces:
    """A SentencePiece vocabulary that encodes a recurring word once.

    Where no token goes on past a space or holds a line end, texts are cut before
    these and the words encoded apart; other vocabularies encode texts whole.
    """

    _WORDS = re.compile(r" +[^ \n]*|\n[^ \n]*").findall

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        names = list(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        self.tokens = [bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        self.apart = not any("▁" in name.lstrip("▁") or "\n" in name for name in names)
        self.space = names.index("▁") if "▁" in names else self.model.unk_id()
        self.words = PieceCache(self._encode_word)

    def _encode_word(self, word: str) -> list[int]:
        # The model puts a space in front of whatever it encodes.
        if word[0] == "\n":
            return self.model.encode(word)[1:]
        return self.model.encode(word[1:]) if word != " " else [self.space]

    def packed(self, text: str) -> bytes:
        """The ids of a text, led by a space, as 32-bit integers."""
        if not self.apart:
            return np.array(self.model.encode(text), np.int32).tobytes()
        return b"".join(map(self.words.__getitem__, self._WORDS(" " + text)))


class Vocabularies:
    """Both tokenizers of a worker, and the bytes of their tokens."""

    def __init__(self, description: bytes, model: bytes):
        self.a, self.b = Codec.of_description(description.decode()), Pieces(model)
        self.a_bytes, self.b_bytes = pa.array(self.a.tokens, pa.binary()), pa.array(self.b.tokens, pa.binary())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of each text, led by a space, in both vocabularies."""
        packed = [self.a.packed(" " + text) for text in texts], [self.b.packed(text) for text in texts]
        a, b = (_lists(np.frombuffer(b"".join(ids), np.int32), [len(one) // 4 for one in ids]) for ids in packed)
        return a, b


_WORKER: dict[str, Vocabularies] = {}


def _vocabularies(shared) -> Vocabularies:
    """The worker's tokenizers, built once per process."""
    key = hashlib.sha1(b"".join(shared.value)).hexdigest()
    if key not in _WORKER:
        _WORKER[key] = Vocabularies(*shared.value)
    return _WORKER[key]


def _lists(values, sizes) -> pa.ListArray:
    ends = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), values if isinstance(values, pa.Array) else pa.array(values))


def _spelt(ids: pa.ListArray, tokens: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether each text's tokens join to exactly its bytes."""
    spelt = tokens.take(pc.list_flatten(ids))
    if not len(spelt):
        return np.array([text == b"" for text in texts], bool)
    joined, ends = memoryview(spelt.buffers()[2]).cast("B"), np.frombuffer(spelt.buffers()[1], np.int32)[ids.offsets.to_numpy()]
    return np.array([joined[a:b] == text for a, b, text in zip(ends, ends[1:], texts)], bool)


def _ends(ids: pa.ListArray, tokens: pa.Array, name: str) -> pa.Table:
    """Every token with its number and the key of its end: document and byte position in one."""
    document = pc.list_parent_indices(ids)
    sums = pc.cumulative_sum(pc.binary_length(tokens).take(pc.list_flatten(ids)).cast(pa.int64()))
    before = np.append(0, sums.to_numpy())[ids.offsets.to_numpy()[:-1]]  # bytes of all earlier documents
    key = pc.add(pc.shift_left(document.cast(pa.int64()), 32), pc.subtract(sums, pa.array(before).take(document)))
    return pa.table({"end": key, name: pa.array(np.arange(len(key)))})


def _counterparts(group: np.ndarray, ids: np.ndarray, name: str) -> pa.Table:
    """Distinct ids of each group, with how often they stand there."""
    return pa.table({"group": group, name: ids}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(
        ["group", name, f"{name}_times"])


def align(ids_a: pa.ListArray, ids_b: pa.ListArray, words: Vocabularies) -> dict[str, pa.Array]:
    """The columns of ``_DOCUMENT`` for texts that both vocabularies spell out."""
    a, b = (pc.list_flatten(ids).to_numpy() for ids in (ids_a, ids_b))
    common = _ends(ids_a, words.a_bytes, "a").join(_ends(ids_b, words.b_bytes, "b"), "end", join_type="inner", use_threads=False).sort_by("end")
    document = pc.shift_right(common["end"], 32).to_numpy()
    sizes_a, sizes_b = (np.diff(common[name].to_numpy(), prepend=-1) for name in "ab")
    groups = np.arange(len(document))

    alone = (sizes_a == 1) & (sizes_b == 1)
    of_a, of_b = np.repeat(groups, sizes_a), np.repeat(groups, sizes_b)
    rest_a, rest_b = ~alone[of_a], ~alone[of_b]
    mixed = _counterparts(of_a[rest_a], a[rest_a], "a").join(
        _counterparts(of_b[rest_b], b[rest_b], "b"), "group", join_type="inner", use_threads=False)
    width = len(words.b_bytes)
    linked = pa.table({
        "document": np.concatenate([document[alone], document[mixed["group"].to_numpy()]]),
        "pair": np.concatenate([a[~rest_a].astype(np.int64) * width + b[~rest_b], mixed["a"].to_numpy().astype(np.int64) * width + mixed["b"].to_numpy()]),
        "links": np.concatenate([np.ones(alone.sum(), np.int64), mixed["a_times"].to_numpy() * mixed["b_times"].to_numpy()])})
    pairs = linked.group_by(["document", "pair"], use_threads=False).aggregate([("links", "sum")]).sort_by("document")

    def per_document(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights, len(ids_a)).astype(np.int64)

    def listed(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pc.binary_join(_lists(pc.cast(pa.array(ids), pa.string()), sizes), ",")

    told = pc.binary_join(_lists(pc.binary_join_element_wise(listed(a, sizes_a), listed(b, sizes_b), "|"), per_document(document)), ";")
    held = per_document(pairs["document"].to_numpy())
    return {"n_a": pc.list_value_length(ids_a).cast(pa.int64()), "n_b": pc.list_value_length(ids_b).cast(pa.int64()),
            "n_groups": pa.array(per_document(document)), "n_links": pa.array(per_document(document, sizes_a * sizes_b)),
            "groups_sha256": pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in told], pa.string()),
            "pairs": _lists(pairs["pair"].combine_chunks(), held), "links": _lists(pairs["links_sum"].combine_chunks(), held)}


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``SLICE`` bytes."""
    run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if a < b)


def aligned(docs: DataFrame, description: str, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document's tokens and groups, with its distinct id pairs (A id times the size of B, plus B id) and their links.

    ``description`` and ``model`` are the vocabularies' files, of a few MB at most;
    the driver reads and broadcasts them.
    """
    contents = []
    for path in (description, model):
        with open(path, "rb") as file:
            contents.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(contents))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabularies(shared)
        for batch in batches:
            for first, last in _slices(batch["text"]):
                part = batch.slice(first, last - first)
                texts = [value or "" for value in part["text"].to_pylist()]
                ids_a, ids_b = words.encode(texts)
                spoken = [b" " + value.encode() for value in texts]
                whole = _spelt(ids_a, words.a_bytes, spoken) & _spelt(ids_b, words.b_bytes, spoken) & np.array([t != "" for t in texts])
                for good, rows in ((True, part.filter(pa.array(whole))), (False, part.filter(pa.array(~whole)))):
                    if not len(rows):
                        continue
                    if good:
                        columns = align(ids_a.filter(pa.array(whole)), ids_b.filter(pa.array(whole)), words)
                    else:
                        none, nothing = pa.array(np.zeros(len(rows), np.int64)), _lists(np.empty(0, np.int64), [0] * len(rows))
                        columns = {"n_a": none, "n_b": none, "n_groups": none, "n_links": none,
                                   "groups_sha256": pa.array([""] * len(rows)), "pairs": nothing, "links": nothing}
                    yield pa.RecordBatch.from_pydict({"row": rows["row"], "id": rows["id"], **columns})

    return written(rows.mapInArrow(run, f"row long, id {dict(rows.dtypes)['id']}, {_DOCUMENT}"))


def pair_counts(documents: DataFrame) -> DataFrame:
    """How many documents link each id pair: pair, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.Table] = []
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch["pairs"])})
            kept.append(pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]))
            if sum(map(len, kept)) > COUNTED:
                kept = [pa.concat_tables(kept).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])]
                if len(kept[0]) > COUNTED // 2:
                    yield from kept.pop().to_batches(100_000)
        for table in kept:
            yield from table.to_batches(100_000)

    return documents.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def token_links(docs: DataFrame, description: str, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_a, n_b, n_groups, n_links, groups_sha256, n_best and count_sum.

    ``n_best`` counts the links whose id pair is linked in more documents than any other
    pair of its A id, or in as many; ``count_sum`` adds up those numbers over all links.
    """
    documents = aligned(docs, description, model, text, key)
    counts = written(pair_counts(documents))
    size_b = _size_of(model)
    token = F.floor(F.col("pair") / size_b)
    most = counts.groupBy(token.alias("token")).agg(F.max("n").alias("most"))
    judged = written(counts.withColumn("token", token).join(most, "token").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))

    told = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    links = documents.select(*told, F.explode_outer(F.arrays_zip("pairs", "links")).alias("l")).select(
        *told, F.col("l.pairs").alias("pair"), F.col("l.links").alias("links"))
    return links.join(bounded(judged, MOST_PAIRS), "pair", "left").groupBy(*told).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("links"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("links") * F.col("n")), F.lit(0)).alias("count_sum")).drop("row").withColumnRenamed("id", key)


def _size_of(model: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model).get_piece_size()
