"""Groups, links and their corpus-wide counts are those of comparing whole texts byte by byte."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dcpulse.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "plain words of a text", " two  spaces\n\n and\tlines \n", "it's 12,345.67 — “quoted” naïve façade", "日本語の文章です。 中文 한국어", "🙂🙃 é́ ​ x",
    "<|endoftext|> </s> <0x41> <s>", "a block ▁ mark", "x" * 3000, "the the the " * 400, None, "", " ", "\n", "\x00\x01 control", "the the the " * 400,
]


def owners(sizes):
    return [token for token, size in enumerate(sizes) for _ in range(size)]


def compared(sizes_a, sizes_b):
    """Groups by common ends and links by shared bytes."""
    a, b = list(accumulate(sizes_a)), list(accumulate(sizes_b))
    groups = [(a.index(end) + 1, b.index(end) + 1) for end in a if end in set(b)]
    return groups, sorted(set(zip(owners(sizes_a), owners(sizes_b))))


def test_groups_and_links_are_those_of_comparing_bytes():
    rng = random.Random(3)
    for _ in range(400):
        cuts = sorted(rng.sample(range(1, 80), rng.randint(0, 60)))
        ends = [sorted({80, *(c for c in cuts if rng.random() < rng.choice((0.6, 1))), *rng.sample(range(1, 80), rng.randint(0, 3))}) for _ in "ab"]
        sizes = [[end - start for start, end in zip([0, *some], some)] for some in ends]
        assert alignment.align(*ends) == compared(*sizes)
    assert alignment.align([], []) == ([], [])


@pytest.fixture(scope="module")
def files(spark):
    return [alignment.read_file(spark, path) for path in FILES]


def whole(texts, files):
    """Each text cut in one piece by the tokenizers' own libraries."""
    a, b, vocabularies = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), alignment.Vocabularies(*files)
    a.encode_special_tokens = True
    linked, rows = Counter(), []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spelt = [[size[n] for n in some] for some, size in zip(ids, (vocabularies.bytes_a, vocabularies.bytes_b))]
        if not text or any(b"".join(some) != b" " + text.encode() for some in spelt):
            rows.append(([], [], [], []))
            continue
        groups, links = compared(*[list(map(len, some)) for some in spelt])
        links = [(ids[0][i], ids[1][j]) for i, j in links]
        linked.update(links)
        rows.append((*ids, groups, links))
    most = defaultdict(int)
    for (_, token), n in linked.items():
        most[token] = max(most[token], n)
    for ids_a, ids_b, groups, links in rows:
        shown = [",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])) for (i, j), (k, m) in zip([(0, 0), *groups], groups)]
        yield (len(ids_a), len(ids_b), len(groups), len(links), ";".join(shown),
               sum(linked[link] == most[link[1]] for link in links), sum(linked[link] for link in links))


def test_documents_are_those_of_cutting_whole_texts(spark, files):
    docs = spark.createDataFrame([(n, text, "own") for n, text in enumerate(TEXTS)], "doc_id long, text string, Groups string").repartition(4)
    found = alignment.align_documents(docs, *files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    expected = list(whole(TEXTS, files))
    assert [tuple(row)[1:] for row in sorted(found.collect())] == expected
    assert expected[6][0] == 0 and expected[5][0] > 0  # a text with the mark for spaces isn't spelt by its pieces; names of special tokens are


def test_odd_rows(documents, no_documents, files):
    found = alignment.align_documents(documents, *files, hashed=True)
    assert found.count() == documents.count() and found.columns[:2] == ["doc_id", "lang"]
    assert found.where("(n_a = 0) <> (groups = '') or n_best > n_links or count_sum < n_links").count() == 0
    assert alignment.align_documents(no_documents, *files).count() == 0
