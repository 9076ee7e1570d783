"""Token alignment against each library's own tokens, cut one by one."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import alignment
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]


@pytest.fixture(scope="module")
def tokens_of(files):
    """The (id, bytes) of both tokenizers' tokens, straight from their libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    as_byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def tokens(text: str) -> tuple[list, list]:
        a = byte_level.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(as_byte[c] for c in token)) for i, token in zip(a.ids, a.tokens, strict=True)]
        b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        b = [(i, bytes([int(x[3:5], 16)]) if pieces.is_byte(i) else x.replace("▁", " ").encode()) for i, x in b]
        return a, b

    return tokens


def plain(tokens: tuple[list, list], text: str | None) -> tuple[int, int, str, list]:
    """Walk both token lists byte by byte and close a group where both end."""
    a, b = tokens
    whole = f" {text}".encode()
    if not text or any(b"".join(token for _, token in side) != whole for side in (a, b)):
        return 0, 0, "", []
    ends = [dict(zip(np.cumsum([len(token) for _, token in side]).tolist(), range(len(side)), strict=True)) for side in (a, b)]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        x, y = ends[0][end] + 1, ends[1][end] + 1
        groups.append(",".join(str(t) for t, _ in a[i:x]) + "|" + ",".join(str(t) for t, _ in b[j:y]))
        links.append((a[x - 1][0], b[y - 1][0]))
        i, j = x, y
    return len(a), len(b), ";".join(groups), links


def sample() -> list[str | None]:
    generator = random.Random(8)
    letters = [*"aeiounrst ", *"  '.,\n\t", "é", "ü", "漢", "字", "\U0001f600", "İ", " ", "0", "7", "$"]
    texts = ["".join(generator.choices(letters, k=generator.randint(1, 200))) for _ in range(300)]
    odd = [None, "", " ", "  x  ", "▁", "a▁b", "<|endoftext|> </s> <0x41>", "x" * 5000, "\x00 \x7f", "ﬁ", "漢" * 700, "a" + " " * 1_100_000 + "b"]
    return texts + odd + texts[:20]


def test_report_equals_tokens_cut_one_by_one(spark, files, tokens_of):
    texts = sample()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 row", "'x' links", "map(1, 2) a")
    expected = [plain(tokens_of(text or ""), text) for text in texts]
    pairs = Counter(link for *_, links in expected for link in links)
    highest = defaultdict(int)
    for (_, b), count in pairs.items():
        highest[b] = max(highest[b], count)
    found = {row.doc_id: tuple(row)[1:] for row in alignment.alignment_report(docs.repartition(3), *files).collect()}
    assert len(found) == len(texts)
    for doc_id, (n_a, n_b, groups, links) in enumerate(expected):
        best = sum(pairs[link] == highest[link[1]] for link in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert found[doc_id] == (n_a, n_b, len(links), len(links), best, sum(pairs[x] for x in links), digest), texts[doc_id]
    assert sum(bool(groups) for *_, groups, _ in expected) > 300


def test_odd_rows(spark, files):
    assert alignment.alignment_report(documents(spark, 0), *files).collect() == []
    assert alignment.alignment_report(documents(spark), *files).count() == documents(spark).count()


def test_shared_cuts_equal_an_intersection():
    generator = np.random.default_rng(3)
    for size in (1, 2, 5, 40, 3000):
        for share in (0.02, 0.3, 0.9):
            ends = np.flatnonzero(np.append(generator.random(size) < share, True))
            others = np.flatnonzero(np.append(generator.random(size) < share, True))
            cuts = alignment.shared_cuts(ends, others, np.array([0]), np.array([len(ends) - 1]))
            assert ends[cuts].tolist() == np.intersect1d(ends, others).tolist()


def test_pairs_are_bounded_by_the_vocabularies(spark, files):
    """Of two tokens that end together the shorter is the end of the longer."""
    one, other, *_ = alignment.vocabularies(*files)
    docs = spark.createDataFrame(list(enumerate(sample())), "doc_id long, text string")
    for row in alignment.pair_counts(alignment.align(docs, *files)).collect():
        a, b = one.tokens[row.a], other.tokens[row.b]
        assert a.endswith(b) or b.endswith(a)
    assert one.sizes.sum() + other.sizes.sum() < 1_000_000
