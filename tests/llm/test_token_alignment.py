import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.token_alignment import align_tokens, document_alignment, last_tokens, load_tokenizers, pair_counts, score_links

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "naïve café, über-größe 12345 and 3.14!", "  two  spaces\n\n\ttabs\r\n", "日本語のテキスト 🙂 emoji", "a" * 500,
    " " * 300, "<|endoftext|> </s> <s> <unk> <0x41>", "▁ kept by one tokenizer only", "", None, "x", "\n", "é", "don't we'll I'M", "The quick brown fox", "\x00 null byte",
]


def aligned_by_hand(texts):
    """Ids cut at common byte offsets by walking both lists of tokens, with the tokenizers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    out = []
    for text in texts:
        groups = []
        if text:
            ids_a = a.encode(" " + text, add_special_tokens=False).ids
            ids_b = b.encode(text)
            as_bytes = [b"?" if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            size_a, size_b = [len(a.id_to_token(i)) for i in ids_a], [len(x) for x in as_bytes]
            left, right, end_a, end_b = [], [], 0, 0
            if sum(size_a) == sum(size_b) and "▁" not in text:
                while ids_a or ids_b:
                    if end_a <= end_b:
                        left.append(ids_a.pop(0))
                        end_a += size_a.pop(0)
                    else:
                        right.append(ids_b.pop(0))
                        end_b += size_b.pop(0)
                    if end_a == end_b:
                        groups.append((left, right))
                        left, right = [], []
        out.append(groups)
    return out


def test_alignment_equals_a_walk_over_both_lists(spark):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice("ab é\n\t.,'1x日<|>") for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    aligned = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)).cache()
    want = aligned_by_hand(texts)
    shown = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    counts = Counter((a[-1], b[-1]) for groups in want for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: r for r in score_links(aligned, pair_counts(aligned)).collect()}
    for i, groups in enumerate(want):
        r, last = got[i], [(a[-1], b[-1]) for a, b in groups]
        assert r.groups == shown(groups), texts[i]
        assert (r.n_a, r.n_b, r.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert r.count_sum == sum(counts[x] for x in last) and r.n_best == sum(counts[x] == most[x[1]] for x in last)


def test_pointer_jumping_reaches_the_end_of_long_chains():
    ends_a, ends_b = np.arange(1, 2001, 2), np.arange(2, 2001, 2)
    ends_a = np.append(ends_a, 2000)
    last_a, last_b = last_tokens(ends_a, ends_b)
    assert set(last_a) == set(last_b) == {len(ends_b) - 1}


def test_every_pair_of_ids_shares_its_last_bytes():
    pair = load_tokenizers()
    for a, b in zip((pair.pairs >> 32)[::997], (pair.pairs & 0xFFFFFFFF)[::997]):
        x, y = pair.bytes_a[a], pair.bytes_b[b]
        assert x.endswith(y) or y.endswith(x)


def test_all_documents_are_aligned(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_alignment(spark, str(tmp_path)).collect()}
    groups = {r.doc_id: r.groups for r in align_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.groups_sha256 for i, r in got.items()} == {i: g and hashlib.sha256(g.encode()).hexdigest() for i, g in groups.items()}
    assert all(r.n_groups == r.n_links for r in got.values())
    empty = align_tokens(spark.createDataFrame(rows, "doc_id long, text string").where(F.lit(False)))
    assert score_links(empty, pair_counts(empty)).count() == 0
