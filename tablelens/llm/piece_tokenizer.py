"""SentencePiece encoding and decoding with a unigram model.

The pieces of a vocabulary file lie in a double-array trie. A text is cut into
the pieces with the greatest sum of log scores (Viterbi); a character that no
piece covers falls back to its bytes. Spaces are markers inside the pieces, so
decoding gives back the text exactly, white space included.

A text is first cut where no piece can reach across, and each distinct part of
a batch is segmented once, all parts in step.

Scores: a vocabulary of a unigram model brings log-probabilities. One of merges
brings ranks only; by Zipf's law rank r then scores log(1 / (r + 3)).

A missing or empty text has no tokens. Texts of any length are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablelens.llm.textbytes import Texts, span_hash, with_text_columns
from tablelens.sources.tables import read_table

MARKER = "▁"
#: Bytes of text whose parts are segmented together.
ENCODE_BYTES = 1 << 20
#: Of so few parts of like length, each is segmented alone: in step, a place costs as
#: much for one part as for many.
FEW_PARTS = 32
VOCABULARY_FILE = "piece_bpe_32k.model"


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of many runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Double arrays: the child of state s by byte b is base[s] + b, if check there
    is s. The third array has each state's piece, or -1."""
    children: list[dict[int, int]] = [{}]
    piece_of = [-1]
    for piece, number in pieces.items():
        node = 0
        for b in piece:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                piece_of.append(-1)
            node = children[node][b]
        piece_of[node] = number
    size = 260 * (len(children) + 1)
    base, check, ends = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    # single children fill the gaps; larger families go behind the last one placed
    gap, behind, queue = 256, 1, [(0, 0)]
    for node, state in queue:
        ends[state] = piece_of[node]
        kids = sorted(children[node])
        if len(kids) == 1:
            gap = used.index(0, gap)
            at = gap - kids[0]
        elif kids:
            at = behind
            while any(used[at + b] for b in kids):
                at += 1
            behind = at
        for b in kids:
            base[state] = at
            used[at + b] = 1
            check[at + b] = state
            queue.append((children[node][b], at + b))
    size = used.rindex(1) + 257
    return base[:size].copy(), check[:size].copy(), ends[:size].copy()


@dataclass
class PieceModel:
    base: np.ndarray
    check: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    #: Token of each byte, and the score of a character that falls back to bytes.
    byte_tokens: np.ndarray
    fallback: float
    #: Bytes that are in no piece, so that text can be cut on both sides.
    alone: np.ndarray
    longest: int
    #: All tokens' bytes, joined, and their bounds.
    spelled: np.ndarray
    bounds: np.ndarray

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_file=path)
        n = vocabulary.get_piece_size()
        scores = np.array([vocabulary.get_score(i) for i in range(n)])
        pieces, spelled, byte_tokens = {}, [], np.full(256, -1, np.int32)
        for i in range(n):
            name = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                spelled.append(bytes([int(name[3:5], 16)]))
                byte_tokens[spelled[-1][0]] = i
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                spelled.append(b"")
            else:
                spelled.append(name.replace(MARKER, " ").encode())
                pieces[spelled[-1]] = i
        if (byte_tokens < 0).any():
            raise ValueError("the vocabulary has no token for some bytes, so text could not be decoded exactly")
        if any(b" " in p.lstrip(b" ") for p in pieces):
            raise ValueError("the vocabulary has pieces that reach from one word to the next")
        ranks = -scores[list(pieces.values())]
        if len(ranks) > 1 and (np.sort(ranks) == np.arange(len(ranks)) + ranks.min()).all():
            scores = -np.log(np.maximum(0, -scores) + 3)
        alone = np.ones(256, bool)
        alone[128:] = False
        alone[np.frombuffer(b"".join(pieces), np.uint8)] = False
        lengths = [len(s) for s in spelled]
        return cls(
            *build_trie(pieces), scores, byte_tokens, float(scores[list(pieces.values())].min()) - 10, alone, max(map(len, pieces)),
            np.frombuffer(b"".join(spelled), np.uint8), np.concatenate([[0], np.cumsum(lengths)]),
        )

    def _segment(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each part, all parts in step: the tokens and their counts."""
        n, width = len(starts), int(lengths.max())
        best = np.full((n, width + 1), -np.inf)
        best[:, 0] = 0
        come, token = np.zeros((n, width + 1), np.int32), np.full((n, width + 1), -1, np.int32)

        def offer(rows: np.ndarray, at: int, end: np.ndarray | int, gain: np.ndarray | float, what: np.ndarray | int) -> None:
            value = best[rows, at] + gain
            better = value > best[rows, end]
            rows = rows[better]
            pick = lambda x: x[better] if isinstance(x, np.ndarray) else x
            best[rows, pick(end)], come[rows, pick(end)], token[rows, pick(end)] = value[better], at, pick(what)

        for at in range(width):
            rows = np.flatnonzero((lengths > at) & (best[:, at] > -np.inf))
            lead = data[starts[rows] + at]
            char = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
            covered = np.zeros(n, bool)
            live, state = rows, np.zeros(len(rows), np.int64)
            char_of = np.zeros(n, np.int64)
            char_of[rows] = char
            for step in range(self.longest):
                inside = lengths[live] > at + step
                live, state = live[inside], state[inside]
                if not len(live):
                    break
                to = self.base[state] + data[starts[live] + at + step].astype(np.int64)
                ok = (self.check[to] == state) & (self.base[state] > 0)
                live, state = live[ok], to[ok]
                piece = self.ends[state]
                done = piece >= 0
                if done.any():
                    offer(live[done], at, at + step + 1, self.scores[piece[done]], piece[done])
                    covered[live[done]] |= char_of[live[done]] == step + 1
            bare = ~covered[rows]
            if bare.any():
                offer(rows[bare], at, at + char[bare], self.fallback, -1)
        found, place = [], lengths.astype(np.int64)
        rows = np.arange(n)
        while len(rows := rows[place[rows] > 0]):
            end = place[rows]
            start = come[rows, end].astype(np.int64)
            found.append((rows, start, end, token[rows, end]))
            place[rows] = start
        row, start, end, what = (np.concatenate(x) for x in zip(*found))
        many = np.where(what < 0, end - start, 1)
        place = _gather(starts[row] + start, many)
        tokens = np.where(np.repeat(what < 0, many), self.byte_tokens[data[place]], np.repeat(what, many))
        order = np.argsort(np.repeat(row, many) * (width + 1) + place - np.repeat(starts[row], many), kind="stable")
        return tokens[order], np.bincount(row, many, n).astype(np.int64)

    @cached_property
    def _lists(self) -> list[list]:
        return [x.tolist() for x in (self.base, self.check, self.ends, self.scores)]

    def _segment_long(self, data: np.ndarray) -> np.ndarray:
        """Tokens of one long part, by the same rules as ``_segment``."""
        text, n = data.tobytes(), len(data)
        base, check, ends, scores = self._lists
        best, come, token = array("d", [-np.inf]) * (n + 1), array("i", [0]) * (n + 1), array("i", [-1]) * (n + 1)
        best[0] = 0
        for at in range(n):
            here = best[at]
            if here == -np.inf:
                continue
            lead = text[at]
            char = at + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            covered, state, end = False, 0, at
            while end < n and base[state] > 0:
                to = base[state] + text[end]
                if check[to] != state:
                    break
                state, end = to, end + 1
                piece = ends[state]
                if piece >= 0:
                    covered |= end == char
                    if here + scores[piece] > best[end]:
                        best[end], come[end], token[end] = here + scores[piece], at, piece
            if not covered and here + self.fallback > best[char]:
                best[char], come[char], token[char] = here + self.fallback, at, -1
        found, end = array("i"), n
        while end:
            start = come[end]
            found.extend([token[end]] if token[end] >= 0 else self.byte_tokens[data[start:end]][::-1].tolist())
            end = start
        return np.frombuffer(found, np.int32)[::-1]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts and the bounds of each text's part."""
        filled = np.diff(texts.offsets) > 0
        shift = np.concatenate([[0], np.cumsum(filled)])
        offsets = texts.offsets + shift
        data = np.full(offsets[-1], 32, np.uint8)
        inside = np.ones(len(data), bool)
        inside[offsets[:-1][filled]] = False
        data[inside] = texts.data
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        space, alone = data == 32, self.alone[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut |= alone
        cut[1:] |= alone[:-1]
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hash(Texts(0, data, offsets).prefix_hash(), starts, ends)
        _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        tokens, counts, begin = [], np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        done = 0
        classes = np.ceil(np.log2(sizes)).astype(int)
        for k in np.unique(classes):
            members = np.flatnonzero(classes == k)
            if len(members) < FEW_PARTS:
                for i in members:
                    made = self._segment_long(data[starts[first[i]] : ends[first[i]]])
                    counts[i], begin[i] = len(made), done
                    done += len(made)
                    tokens.append(made)
                continue
            for part in np.array_split(members, max(1, (len(members) << int(k)) >> 20)):
                made, many = self._segment(data, starts[first[part]], sizes[part])
                counts[part], begin[part] = many, done + np.cumsum(many) - many
                done += len(made)
                tokens.append(made)
        out = np.concatenate(tokens)[_gather(begin[back], counts[back])]
        total = np.concatenate([[0], np.cumsum(counts[back])])
        return out.astype(np.int32), total[np.searchsorted(starts, offsets)]

    def decode(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' bytes and their offsets."""
        sizes = np.diff(self.bounds)[tokens]
        data = self.spelled[_gather(self.bounds[:-1][tokens], sizes)]
        offsets = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        filled = np.diff(offsets) > 0
        inside = np.ones(len(data), bool)
        inside[offsets[:-1][filled]] = False  # the space put before the first word
        return data[inside], offsets - np.concatenate([[0], np.cumsum(filled)])


def encode(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decodes_back``: whether decoding the
    tokens gives the text again."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel.load(vocabulary))

    def compute():
        model = shared.value

        def each(texts: Texts) -> list:
            tokens, bounds = model.encode(texts)
            data, offsets = model.decode(tokens, bounds)
            same = np.array_equal(offsets, texts.offsets) and np.array_equal(data, texts.data)
            good = np.ones(len(texts), bool)
            if not same:
                good[:] = [
                    np.array_equal(data[offsets[i] : offsets[i + 1]], texts.data[texts.offsets[i] : texts.offsets[i + 1]]) for i in range(len(texts))
                ]
            return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens)), np.diff(bounds), good]

        return each

    return with_text_columns(docs, text, [("token_ids", "array<int>"), ("n_tokens", "bigint"), ("decodes_back", "boolean")], compute, keep, ENCODE_BYTES)


def decode(rows: DataFrame, vocabulary: str, tokens: str = "token_ids", text: str = "text") -> DataFrame:
    """Replace or add ``text`` by what the tokens spell. Missing tokens spell nothing."""
    shared = rows.sparkSession.sparkContext.broadcast(PieceModel.load(vocabulary))
    kept = [c for c in rows.columns if c.lower() != text.lower()]
    schema = rows.select(*[f"`{c}`" for c in kept]).schema.add(text, "string")

    def work(batches):
        model = shared.value
        for batch in batches:
            lists = batch.column(tokens)
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            data, offsets = model.decode(lists.flatten().to_numpy(), bounds)
            made = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(made, pa.string())], names=schema.names)

    return rows.mapInArrow(work, schema)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The tokens of every document. The vocabulary file is in the folder that
    TOKENIZER_DIR names, unless given."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encode(read_table(spark, folder, "documents").select("doc_id", "text"), path, keep=["doc_id"])
