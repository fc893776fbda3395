"""Byte-level BPE as a finite-state transducer, with a streaming decoder."""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NEVER = 1 << 60
#: Pieces of text whose ids a worker remembers.
_REMEMBERED = 200_000
#: Bytes of the longest pieces that are encoded together.
_SHORT = 128
#: States of the transducer that a worker remembers.
_STATES = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as source:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source)}


class Transducer:
    """Encode a byte string by reading it once from left to right.

    The merges rank every token. A row of tokens is what the merges make of its bytes
    exactly if this holds for each pair of neighbours, so the possible splits of what has
    been read form a finite automaton. A state is the set of splits that are still open,
    each given by its last token and the bytes of an unfinished one; it is made when a
    text first needs it. A move names, for each split of the next state, the split that it
    continues and the token that it adds. Once all open splits continue the same one, the
    tokens of that one are written. No split stays open for longer than the longest token
    allows, which bounds the lookahead.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # states share these bytes and tuples, as a worker holds very many of them
        self._prefixes = {part: part for token in ranks for part in (token[:n] for n in range(1, len(token)))}
        self._added = {rank: (rank,) for rank in self.tokens}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[bytes, int], list | None] = {}
        self._halves = cache(self._halves)
        self._start = ((-1, b""),)
        self._moves: dict[tuple, tuple[tuple, dict[int, tuple]]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that the last merge of a token joins; None if no merges lead to it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self._ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank == _NEVER:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]] | None:
        """The parts that stand at one end of a token while it grows, each with the rank that ends it."""
        key = (token, side)
        if key not in self._edges:
            found, part, end = [], token, _NEVER
            while part is not None:
                found.append((part, end))
                halves = self._halves(part) if len(part) > 1 else (None, None)
                if halves is None:
                    found = None
                    break
                part, end = halves[side], self._ranks[part]
            self._edges[key] = found and found[::-1]
        return self._edges[key]

    def _can_meet(self, left: int, right: int) -> bool:
        """Whether the merges leave these tokens apart when they stand side by side.

        Merges happen in the order of their ranks, and a token ranks after its parts. The
        tokens stay apart unless two parts at the seam join before either is used up; at
        equal ranks the merge further left comes first.
        """
        key = (left, right)
        found = self._pairs.get(key)
        if found is None:
            after = self._edge(self.tokens[right], 0)
            before = self._edge(self.tokens[left], 1) if left >= 0 else []
            found, i, j = after is not None, 0, 0
            while found and i < len(before):
                (a, a_end), (b, b_end) = before[i], after[j]
                rank = self._ranks.get(a + b, _NEVER)
                if rank < a_end and rank <= b_end and rank != _NEVER:
                    found = False
                elif a_end == b_end == _NEVER:
                    break
                elif a_end <= b_end:
                    i += 1
                else:
                    j += 1
            self._pairs[key] = found
        return found

    def _move(self, state: tuple, byte: int) -> tuple:
        splits = []
        for source, (last, partial) in enumerate(state):
            longer = partial + bytes((byte,))
            rank = self._ranks.get(longer)
            if rank is not None and self._can_meet(last, rank):
                splits.append((rank, b"", source, self._added[rank]))
            partial = self._prefixes.get(longer)
            if partial is not None:
                splits.append((last, partial, source, ()))
        splits.sort()
        state = tuple((last, partial) for last, partial, _, _ in splits)
        state, known = self._moves.setdefault(state, (state, {}))
        sources = {source for _, _, source, _ in splits}
        if len(sources) == 1:
            return sources.pop(), None, [token for _, _, _, token in splits], state, known
        return -1, [(source, token) for _, _, source, token in splits], None, state, known

    def encode(self, data: bytes) -> list[int]:
        if len(self._moves) > _STATES:
            self._moves.clear()
            self._pairs.clear()
        state, waiting, out = self._start, [()], []
        known = self._moves.setdefault(state, (state, {}))[1]
        for byte in data:
            step = known.get(byte)
            if step is None:
                step = known[byte] = self._move(state, byte)
            agreed, adds, fresh, state, known = step
            if agreed >= 0:
                out += waiting[agreed]
                waiting = fresh
            else:
                waiting = [waiting[source] + token for source, token in adds]
        if data:
            out += next(tokens for tokens, (_, partial) in zip(waiting, state) if not partial)
        return out


class Lockstep:
    """The transducer's moves for many short byte strings at once.

    All strings are read from left to right together. For each byte read there is one split
    of what stands before it, so a string's state is the last token up to each byte that an
    unfinished token may start from. Tokens are numbered by rank here.
    """

    def __init__(self, transducer: Transducer, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        number = {token: i for i, token in enumerate(tokens)}
        self._ids = np.array([ranks[token] for token in tokens], "<u4")
        self._lengths = np.array([len(token) for token in tokens], np.int64)
        sides = [[transducer._edge(token, side) for token in tokens] for side in (1, 0)]
        self._usable = np.array([edge is not None for edge in sides[1]])
        order = {rank: i for i, rank in enumerate(self._ids.tolist())} | {_NEVER: len(tokens)}
        self._edges = []
        for edges in sides:
            first = np.cumsum([0] + [len(edge or ()) for edge in edges])
            parts = np.array([number[part] for edge in edges for part, _ in edge or ()], np.int64)
            self._edges.append((first, parts, np.array([order[end] for edge in edges for _, end in edge or ()], np.int64)))
        self._index_joins(tokens, number)
        self._index_prefixes(tokens)

    def _index_joins(self, tokens: list[bytes], number: dict[bytes, int]) -> None:
        joins = {}
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = number.get(token[:cut]), number.get(token[cut:])
                if left is not None and right is not None:
                    joins[left * len(tokens) + right] = i
        self._joins = np.array([*sorted(joins), np.iinfo(np.int64).max])
        self._joined = np.array([*(joins[key] for key in self._joins[:-1].tolist()), len(tokens)])
        self._hint = np.zeros(1 << 22, bool)
        self._hint[self._joins[:-1] & (len(self._hint) - 1)] = True

    def _index_prefixes(self, tokens: list[bytes]) -> None:
        """A tree of bytes; its first nodes are those that longer tokens go on from, and node 0 is none."""
        nodes = {b"": 1}
        for token in tokens:
            part = token[:-1]
            while part not in nodes:
                nodes[part] = len(nodes) + 1
                part = part[:-1]
        self._inner = len(nodes)
        self._next = np.zeros((self._inner + 1, 257), np.int32)
        for token in tokens:
            nodes.setdefault(token, len(nodes) + 1)
        parts = list(nodes)[1:]
        self._next[[nodes[part[:-1]] for part in parts], [part[-1] for part in parts]] = np.arange(2, len(nodes) + 1)
        self._token = np.full(len(nodes) + 1, -1, np.int32)
        usable = np.flatnonzero(self._usable)
        self._token[[nodes[tokens[i]] for i in usable]] = usable

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two tokens make together, or the number of tokens if they make none."""
        keys = left * len(self._ids) + right
        found = np.full(len(keys), len(self._ids))
        maybe = np.flatnonzero(self._hint[keys & (len(self._hint) - 1)])
        place = np.searchsorted(self._joins, keys[maybe])
        found[maybe] = np.where(self._joins[place] == keys[maybe], self._joined[place], len(self._ids))
        return found

    def _can_meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``Transducer._can_meet`` for many pairs."""
        (first, parts, ends), (after_first, after_parts, after_ends) = self._edges
        met = np.ones(len(left), bool)
        open_, i, j = np.arange(len(left)), first[left], after_first[right]
        while len(open_):
            end, after_end = ends[i], after_ends[j]
            joined = self._join(parts[i], after_parts[j])
            apart = (joined >= end) | (joined > after_end)
            met[open_[~apart]] = False
            on = np.flatnonzero(apart & (np.minimum(end, after_end) < len(self._ids)))
            left_moves = end[on] <= after_end[on]
            open_, i, j = open_[on], i[on] + left_moves, j[on] + ~left_moves
        return met

    def _tokens_inside(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where tokens start in the data, and which."""
        found, at = [], np.flatnonzero(data < 256)
        node, depth = np.ones(len(at), np.int32), 0
        while len(at):
            node = self._next[node, data[at + depth]]
            token = self._token[node]
            some = np.flatnonzero(token >= 0)
            found.append((at[some], token[some]))
            more = np.flatnonzero((node > 0) & (node <= self._inner))
            at, node, depth = at[more], node[more], depth + 1
        return tuple(np.concatenate(x) for x in zip(*found))

    def encode(self, strings: list[bytes]) -> list[bytes]:
        """Ids of each string (none is empty) as little-endian unsigned 32-bit integers."""
        lengths = np.array([len(s) for s in strings]) + 1
        stops = np.cumsum(lengths)
        data = np.full(stops[-1], 256, np.int16)
        inside = np.ones(len(data), bool)
        inside[stops - 1] = False
        data[inside] = np.frombuffer(b"".join(strings), np.uint8)
        place = np.arange(len(data)) - np.repeat(stops - lengths, lengths)

        starts, tokens = self._tokens_inside(data)
        order = np.argsort(place[starts].astype(np.int32), kind="stable")
        starts, tokens = starts[order], tokens[order]
        after = starts + self._lengths[tokens]
        bounds = np.searchsorted(place[starts], np.arange(lengths.max()))
        # the last token of what stands before each byte
        last = np.full(len(data), -1, np.int64)
        last[after[: bounds[1]]] = tokens[: bounds[1]]
        for low, high in zip(bounds[1:], bounds[2:]):
            some = low + np.flatnonzero(last[after[low:high]] < 0)
            some = some[self._can_meet(last[starts[some]], tokens[some])]
            last[after[some]] = tokens[some]

        written, at = np.zeros(len(data), bool), stops - 1
        while len(at):
            written[at] = True
            at = at - self._lengths[last[at]]
            at = at[place[at] > 0]
        ids = self._ids[last[written]].tobytes()
        ends = (4 * np.cumsum(written)[stops - 1]).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    """Encode texts to ids with one set of ranks.

    ``pattern`` splits a text into the pieces that are merged separately.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import regex

        self.pattern = regex.compile(pattern)
        self.transducer = Transducer(ranks)
        self.lockstep = Lockstep(self.transducer, ranks)
        self.decoder = Decoder(self.transducer.tokens)
        self._pieces: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces."""
        short = []
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            if len(data) <= _SHORT:
                short.append((piece, data))
            else:
                self._pieces[piece] = np.array(self.transducer.encode(data), "<u4").tobytes()
        if short:
            names, data = zip(*short)
            self._pieces.update(zip(names, self.lockstep.encode(data)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._pieces) > _REMEMBERED:
            self._pieces.clear()
        split = [self.pattern.findall(text) for text in texts]
        self._learn(set().union(*split).difference(self._pieces))
        return [b"".join(map(self._pieces.__getitem__, pieces)) for pieces in split]


class Decoder:
    """Decode ids to text; it needs no more than the token of each rank."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text for each chunk of ids as it arrives.

        A character whose bytes are spread over chunks appears with its last byte;
        bytes that are not UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            yield machine.decode(self.decode_bytes(chunk))
        yield machine.decode(b"", True)


_codecs: dict[tuple[str, str], Codec] = {}


def _shared_codec(spark: SparkSession, ranks_file: str, pattern: str) -> Callable[[], Codec]:
    """A function that gives tasks their worker's codec, which keeps what it has learned."""
    ranks = read_ranks(ranks_file)
    sent, key = spark.sparkContext.broadcast(ranks), (hashlib.md5(repr(sorted(ranks.items())).encode()).hexdigest(), pattern)

    def codec() -> Codec:
        if key not in _codecs:
            _codecs[key] = Codec(sent.value, pattern)
        return _codecs[key]

    return codec


def _decode(decoder: Decoder, data: bytes | None, chunk: int = 4096) -> str | None:
    if data is None:
        return None
    ids = np.frombuffer(data, "<u4")
    return "".join(decoder.decode_stream(ids[i : i + chunk].tolist() for i in range(0, len(ids), chunk)))


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str, decoded: bool = False) -> DataFrame:
    """Encode ``text`` of ``docs``: ``doc_id, ids`` (little-endian unsigned 32-bit integers).

    With ``decoded``, a column ``text`` holds what the ids decode to, made by the same
    worker. A null text is encoded like an empty one and gives no ids. Every row gives one
    row, repeated ones too; other columns are ignored.
    """
    shared = _shared_codec(docs.sparkSession, ranks_file, pattern)
    names = ["doc_id", "ids", *(["text"] if decoded else [])]

    def encode(batches):
        codec = shared()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                ids = codec.encode([text or "" for text in some["text"].to_pylist()])
                columns = [some["doc_id"], pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array([_decode(codec.decoder, data) for data in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary" + (", text string" if decoded else "")
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` back to texts: ``doc_id, ids, text``; null ids give a null text."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def decode(batches):
        decoder = Decoder({rank: token for token, rank in ranks.value.items()})
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                texts = [_decode(decoder, data) for data in some["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {dict(encoded.dtypes)['doc_id']}, ids binary, text string")


def id_digests(decoded: DataFrame, *more: str) -> DataFrame:
    """Count and digest of the ids, and digest of the decoded text, per document.

    ``more`` names further columns to carry along.
    """
    return decoded.select(
        "doc_id", *more, F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

