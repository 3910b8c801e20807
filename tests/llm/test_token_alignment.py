"""Token alignment against a plain version that compares all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest

from candlewick.llm import token_alignment

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_runs_and_groups_cover_all_common_ends():
    rng = random.Random(8)
    for _ in range(3000):
        n = rng.randrange(1, 40)
        ends = [sorted({n} | {k for k in range(1, n) if rng.random() < share}) for share in (rng.random(), rng.random())]
        if rng.random() < 0.5:  # long stretches that agree
            ends[1] = sorted({n} | (set(ends[0]) ^ {rng.randrange(1, n + 1)}))
        links = list(zip(*token_alignment.uneven_links(*ends)))
        starts = [[0, *own] for own in ends]
        overlap = [(a, b) for a in range(len(ends[0])) for b in range(len(ends[1]))
                   if max(starts[0][a], starts[1][b]) < min(ends[0][a], ends[1][b])]
        single = [[k for k in range(len(ends[side])) if k not in {link[side] for link in links}] for side in (0, 1)]
        assert links == sorted(links) and sorted([*zip(*single, strict=True), *links]) == overlap


def plain_alignment(texts):
    """The documents' figures from the libraries that define both tokenizers."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment._byte_alphabet()
    piece = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        sides = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(second.id_to_piece(i)) for i in b]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            found.append(([], [], [], ""))
            continue
        spans = []
        for side in sides:
            ends = [0]
            for token in side:
                ends.append(ends[-1] + len(token))
            spans.append(list(zip(ends, ends[1:])))
        links = [(a[x], b[y]) for x, (s, e) in enumerate(spans[0]) for y, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
        groups, start = [], 0
        for cut in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            inside = lambda ids, own: ",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= cut)
            groups.append(inside(a, spans[0]) + "|" + inside(b, spans[1]))
            start = cut
        found.append((a, b, links, ";".join(groups)))
    return found


@needs_tokenizers
@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_all_pairs(make_documents, odd_rows, monkeypatch, small):
    if small:  # long texts in several pieces, documents in many blocks
        monkeypatch.setattr(token_alignment, "PIECE_CHARS", 40)
        monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 100)
    rng = random.Random(3)
    # Invented texts with control strings, marks and blanks that tokenizers treat in their own ways.
    strange = ["<s> </s><|endoftext|> <0x41>", "a▁b", "▁", " two  blanks   three ", "tab\tline\n\n", "\x00 nul", "naïve café 漢字 😀", "don't we'll"]
    rows = [(i, t and t[:1500], s) for i, t, s in odd_rows] + [(500 + k, t, None) for k, t in enumerate(strange)]
    rows += [(600 + k, "".join(chr(rng.choice((rng.randrange(32, 127), 32, rng.randrange(160, 0x2000)))) for _ in range(60)), None) for k in range(20)]
    plain = dict(zip((i for i, _, _ in rows), plain_alignment([t for _, t, _ in rows])))
    counts = Counter(link for _, _, links, _ in plain.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r["doc_id"]: r for r in token_alignment.align_documents(make_documents(rows), *token_alignment.read_tokenizers()).collect()}
    assert len(got) == len(rows) and sum(not links for _, _, links, _ in plain.values()) > 2
    for i, (a, b, links, groups) in plain.items():
        row = got[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(groups.split(";")) if groups else 0, len(links))
        assert row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == most[link[1]] for link in links)


@needs_tokenizers
def test_nothing_to_align(make_documents):
    files = token_alignment.read_tokenizers()
    assert token_alignment.align_documents(make_documents([]), *files).count() == 0
    row = token_alignment.align_documents(make_documents([(1, None, None)]), *files).first()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "")
