"""Token counts of texts, from a byte-pair vocabulary compiled into a finite-state transducer.

A piece of the vocabulary ends a text's tokens exactly where the encoder never merges across
its left edge, and that depends on the token before it alone. So after every character the
transducer knows the last token, and its state holds the last token at each place from which a
later piece may still start. A transition carries the number of tokens that its character adds,
negative where it joins earlier ones. States are compiled when a text first reaches them, many at
a time, and kept in a bounded table.

Texts are read in chunks side by side. Each chunk is a map from the state before it to the state
after it, known at first for one likely state; a parallel prefix scan composes the maps, and
chunks that were entered in another state are read again from there. Only the compiled
vocabulary, of fixed size, travels to the tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.texts import Block, annotate, documents, positions

RESET, SPACE_MARK = 0, "▁"
KNOWN = 5  # classes 1 to 4: characters of that many bytes outside the vocabulary
NONE, DEAD = -1, -2  # no token before this place; no piece can start here
CHUNK, LOOK_BACK = 256, 32
MOST_STATES = 1 << 19
LIMIT = 4096


class Vocabulary:
    """The pieces of a byte-pair model with byte fallback, as arrays.

    Pieces must be ranked in the order in which training merged them, and texts pass unchanged but for
    spaces, which count as U+2581; one more is put before a text that is not empty.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        score = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        chars = dict.fromkeys("".join(score))
        self.weight = [1 if c in score else len(c.encode()) for c in chars]
        pieces = [*chars, *sorted((p for p in score if len(p) > 1), key=len)]
        self.weight = np.array(self.weight + [1] * (len(pieces) - len(chars)), np.int8)
        number = {p: i for i, p in enumerate(pieces)}
        self.width = KNOWN + len(chars)
        self.classes = np.repeat(np.array([1, 2, 3, 4], np.int16), [0x80, 0x780, 0xF800, 0x100000])
        self.classes[[ord(c) for c in chars]] = KNOWN + np.arange(len(chars))
        self.space = self.classes[ord(" ")] = self.classes[ord(SPACE_MARK)]

        n = len(pieces)
        self.level, self.left, self.right = np.full(n, np.inf), np.arange(n), np.arange(n)
        self.length = np.array([len(p) for p in pieces])
        made = np.ones(n, bool)
        for i in range(len(chars), n):
            parts = self.last_merge(pieces[i], score)
            made[i] = parts is not None
            if parts:
                self.left[i], self.right[i] = number[parts[0]], number[parts[1]]
                self.level[i] = score[pieces[i]]
                if self.level[i] > min(self.level[self.left[i]], self.level[self.right[i]]):
                    raise ValueError(f"piece {pieces[i]!r} ranks before its own parts")
        pairs = {number[p[:k]] << 32 | number[p[k:]]: score[p] for p in pieces for k in range(1, len(p)) if p[:k] in number and p[k:] in number}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_score = np.array([pairs[k] for k in sorted(pairs)])
        self.build_trie(pieces, made)

    @staticmethod
    def last_merge(piece: str, score: dict[str, float]) -> tuple[str, str] | None:
        """The two parts that the encoder joins last to make this piece; None if it never makes it."""
        parts = list(piece)
        while len(parts) > 1:
            joined = [(score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score]
            if not joined:
                return None
            i = -max(joined)[1]
            last = parts[i], parts[i + 1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return last

    def build_trie(self, pieces: list[str], made: np.ndarray) -> None:
        """All beginnings of pieces as nodes, with links to the longest shorter beginning that ends alike."""
        nodes, edges, ends = {"": 0}, {}, {}
        for i, piece in enumerate(pieces):
            for k in range(1, len(piece) + 1):
                if piece[:k] not in nodes:
                    nodes[piece[:k]] = len(nodes)
                    edges[nodes[piece[:k - 1]] * self.width + int(self.classes[ord(piece[k - 1])])] = nodes[piece[:k]]
            if made[i]:
                ends[nodes[piece]] = i
        self.fail = np.zeros(len(nodes), np.int64)
        self.longest = np.full(len(nodes), -1)  # the longest piece that a node's text ends with
        self.shorter = np.full(len(pieces), -1)  # the next one for each piece
        self.live = np.ones(len(nodes), np.int64)  # bit k: a longer piece may start k characters back
        self.rest = np.zeros(len(nodes), np.int64)  # the longest ending that can still grow
        inner = np.zeros(len(nodes), bool)
        inner[np.array(list(edges)) // self.width] = True
        for text in sorted(nodes, key=len)[1:]:
            node = nodes[text]
            back = self.fail[node] = next(nodes[text[k:]] for k in range(1, len(text) + 1) if text[k:] in nodes)
            self.longest[node] = ends.get(node, self.longest[back])
            if node in ends:
                self.shorter[ends[node]] = self.longest[back]
            self.live[node] = self.live[back] | (int(inner[node]) << len(text))
            self.rest[node] = node if inner[node] else self.rest[back]
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[k] for k in sorted(edges)])

    def step(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The longest beginning of a piece that the text ends with after one more character."""
        out = np.zeros(len(node), np.int64)
        left = np.arange(len(node))
        while len(left):
            at = positions(self.edges, node[left] * self.width + symbol[left])
            out[left[at >= 0]] = self.targets[at[at >= 0]]
            left = left[(at < 0) & (node[left] > 0)]
            node = np.where(np.isin(np.arange(len(node)), left), self.fail[node], node) if len(left) else node
        return out

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the encoder leaves each pair of neighbouring pieces as it is.

        Merges are undone from the last to the first. A merge across the edge would have come before the one
        just undone if it ranks higher, or equally high and further left.
        """
        out, left = np.ones(len(a), bool), np.arange(len(a))
        bound, from_right = np.full(len(a), -np.inf), np.zeros(len(a), bool)
        while len(left):
            at = positions(self.pairs, a << 32 | b)
            across = self.pair_score[at]
            crossed = (at >= 0) & ((across > bound) | (from_right & (across == bound)))
            out[left[crossed]] = False
            go = ~crossed & ((self.length[a] > 1) | (self.length[b] > 1))
            left, a, b = left[go], a[go], b[go]
            from_right = self.level[b] <= self.level[a]
            from_right &= self.length[b] > 1
            bound = np.where(from_right, self.level[b], self.level[a])
            a, b = np.where(from_right, a, self.right[a]), np.where(from_right, self.left[b], b)
        return out


class Transducer:
    """States and transitions compiled so far. State 0 stands before a text."""

    def __init__(self, words: Vocabulary):
        self.words, self.depth = words, int(words.length.max())
        self.clear()

    def clear(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.node = np.zeros(1024, np.int64)
        self.tokens = np.zeros((1024, self.depth), np.int32)
        self.since = np.zeros((1024, self.depth), np.int8)
        self.used, self.bits = 0, 16
        self.table = np.full((1 << self.bits, 2), -1, np.int64)
        start = np.full((1, self.depth), DEAD, np.int32)
        start[0, 0] = NONE
        self.intern(np.zeros(1, np.int64), start, np.zeros((1, self.depth), np.int8))

    def intern(self, node: np.ndarray, tokens: np.ndarray, since: np.ndarray) -> np.ndarray:
        rows = np.concatenate([node.astype("<i4")[:, None].view(np.uint8), tokens.view(np.uint8), since.view(np.uint8)], 1)
        flat, size = rows.tobytes(), rows.shape[1]
        first = len(self.ids)
        out = np.array([self.ids.setdefault(flat[i:i + size], len(self.ids)) for i in range(0, len(flat), size)])
        while len(self.ids) > len(self.node):
            self.node, self.tokens, self.since = (np.concatenate([x, np.zeros_like(x)]) for x in (self.node, self.tokens, self.since))
        new = out >= first
        self.node[out[new]], self.tokens[out[new]], self.since[out[new]] = node[new], tokens[new], since[new]
        return out

    def compile(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state and the tokens added, for each state and character."""
        w, n = self.words, len(state)
        tokens, since = np.full((n, self.depth), DEAD, np.int32), np.zeros((n, self.depth), np.int8)
        tokens[:, 0] = NONE
        added = np.where(symbol < KNOWN, symbol, 0)
        known = np.flatnonzero(symbol >= KNOWN)
        node = np.zeros(n, np.int64)
        node[known] = w.step(self.node[state[known]], symbol[known])
        piece, left = w.longest[node], known
        while len(left):
            b = piece[left]
            before = self.tokens[state[left], w.length[b] - 1].astype(np.int64)
            fits = before == NONE
            fits[~fits] = w.apart(before[~fits], b[~fits])
            done = left[fits]
            added[done] = w.weight[b[fits]] - self.since[state[done], w.length[b[fits]] - 1]
            left = left[~fits]
            piece[left] = w.shorter[piece[left]]
        tokens[known, 0] = piece[known]
        tokens[known, 1:] = self.tokens[state[known], :-1]
        since[known, 1:] = self.since[state[known], :-1] + added[known, None]
        dead = (w.live[node][:, None] >> np.arange(self.depth) & 1) == 0
        tokens[dead], since[dead] = DEAD, 0
        return self.intern(w.rest[node], tokens, since), added

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The table's slot for each key: where it stands, or the free one where it belongs."""
        mask = len(self.table) - 1
        slot = ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)
        held = self.table[slot, 0]
        off = np.flatnonzero((held != keys) & (held >= 0))
        while len(off):
            slot[off] = (slot[off] + 1) & mask
            held = self.table[slot[off], 0]
            off = off[(held != keys[off]) & (held >= 0)]
        return slot

    def store(self, keys: np.ndarray, values: np.ndarray) -> None:
        while 2 * (self.used + len(keys)) > len(self.table):
            old = self.table[self.table[:, 0] >= 0]
            self.bits, self.used = self.bits + 2, 0
            self.table = np.full((1 << self.bits, 2), -1, np.int64)
            self.store(old[:, 0].copy(), old[:, 1])
        self.used += len(keys)
        while len(keys):
            slot = self.find(keys)
            self.table[slot] = np.stack([keys, values], 1)
            lost = self.table[slot, 0] != keys  # two new keys met in one slot
            keys, values = keys[lost], values[lost]

    def read(self, state: np.ndarray, symbols: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Reads ``length`` symbols from each start and state; returns the last states and the tokens added at every step.

        A reader that needs a new transition waits until a good part of the others wait too.
        """
        last, added = state.copy(), np.empty(len(state) * length, np.int8)
        lane = np.arange(len(state))
        offset = start - lane * length
        to = lane * length  # where each reader writes next
        waiting: list[np.ndarray] = []
        size = 0
        while len(lane) or waiting:
            keys = state * self.words.width + symbols[to + offset[lane]]
            found = self.table[self.find(keys)]
            hit = found[:, 0] == keys
            if not hit.all():
                waiting.append(np.stack([lane[~hit], to[~hit], keys[~hit]]))
                size += waiting[-1].shape[1]
                lane, to, found = lane[hit], to[hit], found[hit]
            state = found[:, 1] >> 8
            added[to] = (found[:, 1] & 255) - 128
            to = to + 1
            over = to == (lane + 1) * length
            if over.any():
                last[lane[over]] = state[over]
                lane, to, state = lane[~over], to[~over], state[~over]
            if size > len(lane) >> 3:
                more, places, keys = np.concatenate(waiting, 1)
                new = np.unique(keys)
                target, tokens = self.compile(new // self.words.width, new % self.words.width)
                self.store(new, target << 8 | (tokens + 128))
                lane, to, state = np.append(lane, more), np.append(to, places), np.append(state, keys // self.words.width)
                waiting, size = [], 0
        return last, added.reshape(-1, length)

    def count(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens in all symbols before each place, for a sequence that begins before a text."""
        if len(self.ids) > MOST_STATES:
            self.clear()
        n = -(-len(symbols) // CHUNK)
        symbols = np.append(symbols, np.zeros(n * CHUNK - len(symbols), symbols.dtype))
        lane, start = np.arange(n), np.zeros(n, np.int64)
        start[1:] = self.read(start[1:], symbols, lane[1:] * CHUNK - LOOK_BACK, LOOK_BACK)[0]
        end, added = self.read(start, symbols, lane * CHUNK, CHUNK)
        while True:
            # A map's entry leads to the next chunk's entry for the state in which it ends.
            keys, wanted = lane << 32 | start, (lane + 1) << 32 | end
            order = np.argsort(keys)
            at = positions(keys[order], wanted)
            hop = np.append(np.where(at >= 0, order[at], len(lane)), len(lane))
            path = np.zeros(1, np.int64)
            for _ in range(n.bit_length()):
                path = np.concatenate([path, hop[path]])
                hop = hop[hop]
            path = path[path < len(lane)]
            if len(path) == n:
                break
            new = np.unique(wanted[(at < 0) & (lane + 1 < n)])
            to, more = self.read(new & 0xFFFFFFFF, symbols, (new >> 32) * CHUNK, CHUNK)
            lane, start, end = np.append(lane, new >> 32), np.append(start, new & 0xFFFFFFFF), np.append(end, to)
            added = np.concatenate([added, more])
        return np.append(0, np.cumsum(added[path[np.argsort(lane[path])]], dtype=np.int64))


def count_tokens(docs: DataFrame, words: Vocabulary, keep: list[str] | None = None) -> DataFrame:
    """Each document (as ``row``) with n_bytes and n_tokens of its whole text; null and empty texts have none.

    Equal texts count alike, every row on its own. Special strings inside a text are ordinary text.
    """
    made: list[Transducer] = []

    def run(block: Block) -> list[np.ndarray]:
        if not made:
            made.append(Transducer(words))
        size = np.diff(block.bounds)
        codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        starts = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.bounds[:-1]]
        symbols = words.classes[codes]
        # Before each text stands a reset, then a space unless it is empty.
        marks = np.stack([np.full(len(size), RESET), np.full(len(size), words.space)], 1)[np.stack([size >= 0, size > 0], 1)]
        symbols = np.insert(symbols, np.repeat(starts, 1 + (size > 0)), marks)
        before = starts + np.append(0, np.cumsum(1 + (size > 0)))[:-1]
        total = made[0].count(symbols)
        return [size, np.diff(np.append(total[before], total[len(symbols)]))]

    return annotate(docs, keep, run, "n_bytes long, n_tokens long")


def token_report(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens.

    ``model_file`` defaults to the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    words = Vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(documents(spark, sf_dir), words, ["doc_id"]).select(
        "row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
