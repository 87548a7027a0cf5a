import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlake.llm import queries
from marketlake.llm import token_alignment as T
from tests.llm.rows import SCHEMA, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]


def _aligned(rows):
    """Whole texts are encoded at once, and every pair of tokens is tried for common bytes."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    bytes_of = T._byte_level()
    out, holders = [], Counter()
    for row in rows:
        text = (" " + (row.text or "")).encode()
        a = [(i, bytes(bytes_of[c] for c in first.id_to_token(i))) for i in first.encode(text.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(row.text or "")]
        if not row.text or b"".join(x for _, x in a) != text or b"".join(x for _, x in b) != text:
            out.append((row.doc_id, [], [], [], []))
            continue
        ends = []
        for tokens in (a, b):
            at, own = 0, []
            for i, x in tokens:
                own.append((at, at + len(x), i))
                at += len(x)
            ends.append(own)
        links, j = [], 0
        for s, e, i in ends[0]:
            while ends[1][j][1] <= s:
                j += 1
            for s2, _, k in ends[1][j:]:
                if s2 >= e:
                    break
                links.append((i, k))
        cuts = sorted({e for _, e, _ in ends[0]} & {e for _, e, _ in ends[1]})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in own if low <= s and e <= cut) for own in ends))
            low = cut
        holders.update(set(links))
        out.append((row.doc_id, a, b, groups, links))
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    digest = lambda g: hashlib.sha256(";".join(g).encode()).hexdigest() if g else ""
    rows = [(d, len(a), len(b), len(g), len(ln), sum(holders[x] == most[x[0]] for x in ln), sum(holders[x] for x in ln), digest(g)) for d, a, b, g, ln in out]
    return sorted(rows, key=str), holders


def _short(spark, n=120):
    """Texts of the test table that the brute force can take, whole."""
    docs = queries.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    return docs.orderBy("n_chars").limit(n)


def test_table_matches_whole_text_encoding(spark):
    docs = _short(spark)
    found = sorted(map(tuple, T.align_documents(docs, digest=True).collect()), key=str)
    assert found == _aligned(docs.collect())[0]


ODD = [
    "a  b   c\n\n d\t\te ", " lead", "  two", "\n", " ", "it's we'll 12,345.67 x²", "<|endoftext|> </s> <s>", "a▁b", "　wide space  line",
    "日本語 テキスト", "🙂🙂 👩‍👩‍👧 é", "\x00\x01 \x1c \x85 x", "word " * 300, "x" * 3000, "A-b_c/d.e" * 50,
]


@pytest.mark.parametrize("records", [T.RUN_RECORDS, 10])
def test_odd_rows(spark, monkeypatch, records):
    """White space of all kinds, special tokens as text, bytes that a tokenizer loses, and many small runs and shares."""
    monkeypatch.setattr(T, "RUN_RECORDS", records)
    monkeypatch.setattr(T, "SHARE_BYTES", 200 if records == 10 else T.SHARE_BYTES)
    monkeypatch.setattr(T, "slices", lambda batches, column: (b.slice(i, 4) for b in batches for i in range(0, b.num_rows, 4)))
    rows = [(1000 + i, t, None, None, None, None, None) for i, t in enumerate(ODD)]
    docs = odd_documents(spark).union(spark.createDataFrame(rows, SCHEMA)).repartition(4)
    expected, holders = _aligned(docs.collect())
    assert sorted(map(tuple, T.align_documents(docs, digest=True).collect()), key=str) == expected
    assert {(r.a, r.b): r.documents for r in T.token_pairs(docs).collect()} == dict(holders)


def test_groups_as_text_and_empty_table(spark):
    [row] = T.align_documents(spark.createDataFrame([(1, "word", None, None, None, None, None)], SCHEMA)).collect()
    assert (row.n_groups, row.groups.count("|")) == (1, 1)
    assert T.align_documents(spark.createDataFrame([], SCHEMA)).count() == 0
