import itertools
import random
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from revlens.llm.packing import choose_cuts, pack_documents
from revlens.llm.subwords import SubwordEncoder, vocabulary_path

ODD_TEXTS = [None, "", " ", "a", "a  b", "a   b\n\n\nc", " a b ", "\n", "x\n y", "it's they'll\tgo", "é è ü　w", "a   b\x1c c",
             "one <|endoftext|> two", "1234 a1b2 $$$%%% x.\nY z!", "word " * 3000 + "end.", "no-space" * 2000, "日本 語。 \r\n ok"]


@lru_cache
def plain_tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def plain_ids(text):
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_plain_tokenizer():
    pick = random.Random(4)
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(pick.choices("ab .\n'é1\t", weights=[5, 5, 5, 1, 1, 1, 1, 1, .2], k=40)) for _ in range(400)]
    encoder = SubwordEncoder(vocabulary_path())
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [plain_ids(t) for t in texts]


def test_cuts_cost_the_least():
    pick = random.Random(2)
    for _ in range(60):
        places = sorted(pick.sample(range(1, 26), 9))
        penalties = [pick.choice([0, 1, 4]) for _ in places]
        length = 12
        if max(np.diff([0, *places])) > length:
            continue

        def cost(cuts):
            sizes = np.diff([0, *cuts])
            return sum(length - sizes) + sum(penalties[places.index(c)] for c in cuts) if max(sizes) <= length else np.inf
        every = (c + (places[-1],) for k in range(9) for c in itertools.combinations(places[:-1], k))
        assert cost(choose_cuts(np.array(places), np.array(penalties, float), length)) == min(map(cost, every))


def test_pieces_hold_every_id_once(docs_of):
    rows = list(enumerate(ODD_TEXTS)) + [(3, "a"), (3, "a")]
    found = pack_documents(docs_of(rows, 2), length=64).collect()
    sequences = {}
    for r in found:
        assert len(r.ids) == 4 * r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    for i, text in rows[:-2]:
        pieces = sorted((r.start, bytes(r.ids)) for r in found if r.doc_id == i)
        if i != 3:
            assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*plain_ids(text), 0]
    assert sum(r.length for r in found if r.doc_id == 3) == 6
    assert sum(r.length for r in found) > 0.9 * 64 * (len(sequences) - 2)


def test_no_documents(docs_of):
    assert pack_documents(docs_of([])).collect() == []


def test_what_is_left_fits_one_sequence(docs_of):
    # The first is packed before the task's end, which leaves less than one sequence.
    for text in ("word " * 1_100_000, "a"):
        found = sorted(pack_documents(docs_of([(1, text)], 1), length=64).collect(), key=lambda r: r.start)
        assert sum(r.length for r in found) == found[0].doc_tokens == len(plain_ids(text)) + 1
        assert {type(r.offset) for r in found} == {int}
