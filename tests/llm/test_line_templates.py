"""Tests for line deduplication, using synthetic templates and a brute-force reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from marketmart.llm import queries
from marketmart.llm.line_templates import (
    TemplateConfig,
    describe_templates,
    remove_template_lines,
    find_template_lines,
)
from tests.compare import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_column,
)
from tests.measure import measured

pytestmark = pytest.mark.side_by_side


def tokens_of(line: str) -> list[str]:
    raw_tokens = re.findall(r"[^ \t-\r]+", line)
    masked_tokens = [
        "<*>" if re.search("[0-9@]|://", token) else token for token in raw_tokens
    ]
    return (
        masked_tokens if any(map(str.isalpha, "".join(masked_tokens))) else raw_tokens
    )


def enumerate_templates(line: str, config: TemplateConfig):
    tokens = tokens_of(line)
    prefix = tokens[: config.leading_tokens]
    suffix = tokens[config.leading_tokens :]
    bounds = [max(min(len(suffix), i), len(suffix) * i // 6) for i in range(7)]
    fields = [tuple(suffix[start:end]) for start, end in zip(bounds, bounds[1:])]
    if tokens:
        for wildcards in combinations(
            range(6), min(config.open_fields, (len(tokens) - 1) // 3)
        ):
            yield len(tokens), *prefix, *(
                None if n in wildcards else f for n, f in enumerate(fields)
            )


def find_matching_lines(
    keys_by_line: dict, n_fixed: int, config: TemplateConfig
) -> set:
    counts = Counter(key for keys in keys_by_line.values() for key in keys)
    template = {key for key, count in counts.items() if 2 * count > len(keys_by_line)}
    matches = {
        line for line, keys in keys_by_line.items() if len(keys & template) >= n_fixed
    }
    return matches if len(dict(matches)) >= config.min_documents else set()


def find_variants_by_majority(texts: dict, config: TemplateConfig):
    leaves = defaultdict(dict)
    for doc_id, text in texts.items():
        for line_no, tokens in enumerate(map(tokens_of, (text or "").split("\n"))):
            leaf_key = len(tokens), *tokens[: config.leading_tokens]
            leaves[leaf_key][doc_id, line_no] = set(enumerate(tokens))
    for (n_tokens, *_), lines in leaves.items():
        n_wildcards = n_tokens * (100 - config.min_fixed_percent) // 100
        if not n_tokens or n_wildcards <= min(config.open_fields, (n_tokens - 1) // 3):
            continue
        yield from (
            matched := find_matching_lines(lines, n_tokens - n_wildcards, config)
        )
        counts, nodes = Counter(
            key for keys in lines.values() for key in keys
        ), defaultdict(dict)
        for line in lines.keys() - matched:
            ranked = sorted((counts[key], key) for key in lines[line])
            if (
                sum(2 * count > config.min_documents for count, _ in ranked)
                >= n_tokens - n_wildcards
            ):
                for key in [
                    key for count, key in ranked if count >= config.min_documents
                ][:3]:
                    nodes[key][line] = lines[line]
        for node in nodes.values():
            yield from find_matching_lines(node, n_tokens - n_wildcards, config)


def edited(rng: random.Random, line: str, positions) -> str:
    words = enumerate(line.split())
    return " ".join(
        random_text(rng, 1) if i in positions else word for i, word in words
    )


def brute_force_template_lines(texts: dict, config: TemplateConfig) -> set:
    lines_by_template = defaultdict(set)
    for doc_id, text in texts.items():
        for line_no, line in enumerate((text or "").split("\n")):
            for template in enumerate_templates(line, config):
                lines_by_template[template].add((doc_id, line_no))
    recurring = (
        lines
        for lines in lines_by_template.values()
        if len(dict(lines)) >= config.min_documents
    )
    return set(find_variants_by_majority(texts, config)).union(*recurring)


def clean_texts(spark, texts, **config_kwargs) -> list:
    result_df = remove_template_lines(
        documents(spark, texts), TemplateConfig(**config_kwargs)
    )
    return [text for _, text in sorted(to_tuples(result_df))]


@pytest.mark.parametrize(("leading_tokens", "open_fields"), [(2, 2), (1, 3), (0, 0)])
def test_small_vocabulary_lines_match_brute_force(spark, leading_tokens, open_fields):
    rng = random.Random(1)
    words = ["a", "b", "c", "é", "7", "x@y"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 11))) for _ in range(4_000)]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *("\n".join(lines[i::400]) for i in range(400))])
    )
    config = TemplateConfig(3, leading_tokens, open_fields, keep_originals=False)
    actual = to_tuples(
        find_template_lines(documents(spark, texts), config), "doc_id", "line_no"
    )
    assert sorted(actual) == sorted(brute_force_template_lines(texts, config))


def test_removes_only_boilerplate_from_sample(spark, samples):
    texts = read_sample_column(samples / "sf0.01", "documents")
    recurring = brute_force_template_lines(texts, TemplateConfig())
    removed = set()
    for doc_id, text, dropped, n_dropped in to_tuples(
        queries.line_dedup(spark, str(samples / "sf0.01"))
    ):
        dropped_line_nos = {line["line_no"] for line in dropped}
        lines = enumerate(texts.pop(doc_id).split("\n"))
        assert text == "\n".join(
            line for line_no, line in lines if line_no not in dropped_line_nos
        )
        assert n_dropped == len(dropped_line_nos)
        removed |= {(doc_id, line_no) for line_no in dropped_line_nos}
    assert (
        not texts
        and removed <= recurring
        and len(removed) > 0.98 * len(recurring) > 300
    )


def test_variable_fields_become_wildcards(spark):
    rng = random.Random(1)
    bodies = [f"{random_text(rng, 40)}\n\n{random_text(rng, 7)}" for _ in range(5)]
    bylines = [
        f"Posted by {random_text(rng, 1)} in {random_text(rng, 1)} on 2025-03-0{n}"
        for n in range(5)
    ]
    texts = [f"{byline}\n{body}" for byline, body in zip(bylines, bodies)]
    assert clean_texts(spark, texts) == bodies
    assert clean_texts(spark, texts[:4]) == texts[:4]
    docs_df = documents(spark, texts)
    templates_df = describe_templates(docs_df, find_template_lines(docs_df))
    assert to_tuples(templates_df, "template", "n_lines") == [
        ("Posted by <*> in <*> on <*>", 5)
    ]


def test_scattered_variable_tokens_become_wildcards(spark):
    rng = random.Random(1)
    template = "Written by <*> and then edited by <*> with pictures from <*>"
    bodies = [random_text(rng, 40) for _ in range(5)]
    texts = [f"{edited(rng, template, (2, 7, 11))}\n{body}" for body in bodies]
    assert clean_texts(spark, texts) == bodies
    docs_df = documents(spark, texts)
    templates_df = describe_templates(docs_df, find_template_lines(docs_df))
    assert to_tuples(templates_df, "template", "n_lines") == [(template, 5)]


def test_near_duplicate_removal_respects_min_fixed_percent_and_min_documents(spark):
    rng = random.Random(1)
    line = random_text(rng, 100)
    rare_line = random_text(rng, 100)
    at_limit, over_limit = (
        edited(rng, line, range(2, 100, 3)[:n_edits]) for n_edits in (30, 31)
    )
    rare_texts = [
        "\n".join(edited(rng, rare_line, (5, 50, 95)) for _ in range(3))
        for _ in range(4)
    ]
    assert clean_texts(spark, [*[line] * 5, at_limit, over_limit, *rare_texts]) == [
        line,
        *[""] * 5,
        over_limit,
        *rare_texts,
    ]


def test_large_cluster_without_exact_duplicates_keeps_original(spark):
    rng = random.Random(1)
    line = random_text(rng, 120)
    texts = [edited(rng, line, rng.sample(range(2, 120), 15)) for _ in range(300)]
    assert clean_texts(spark, texts) == [texts[0], *[""] * 299]


def test_separates_multiple_clusters_in_one_large_leaf(spark):
    rng = random.Random(1)
    unrelated, base_lines = (
        [f"It is {random_text(rng, 38)}" for _ in range(count)] for count in (200, 6)
    )
    variants = [
        edited(rng, base_line, rng.sample(range(2, 40), 5))
        for base_line in base_lines * 25
    ]
    actual = clean_texts(spark, unrelated + variants, keep_originals=False)
    assert actual[:200] == unrelated and actual[200:].count("") >= 0.97 * len(variants)


def test_shuffle_size_scales_linearly_for_small_vocabulary_leaf(spark):
    rng = random.Random(1)
    words = "up down idle busy ok late lost new".split()
    rows_shuffled = []
    for n_lines in (1_000, 2_000):
        texts = [
            f"Status row {' '.join(rng.choices(words, k=18))}" for _ in range(n_lines)
        ]
        with measured(spark) as metrics:
            assert to_tuples(find_template_lines(documents(spark, texts))) == []
        rows_shuffled.append(metrics.rows_shuffled)
    assert rows_shuffled[1] < 2.2 * rows_shuffled[0]


@pytest.mark.parametrize("own_words", [5, 300])
def test_keeps_one_copy_of_duplicated_article_quoted_by_earlier_page(spark, own_words):
    rng = random.Random(1)
    paragraphs = [random_text(rng, 30) for _ in range(5)]
    comment = random_text(rng, own_words)
    quoting_page = "\n".join([comment, *paragraphs[:3]])
    article = "\n".join(paragraphs)
    assert clean_texts(spark, [quoting_page, *[article] * 5]) == [
        comment,
        article,
        *[""] * 4,
    ]


def test_preserves_single_document_logs_and_numeric_lines(spark):
    log = "\n".join(f"job {i} ended after {i}s" for i in range(50))
    texts = [log, *(f"{i} {i + 1} {i + 2}" for i in range(9))]
    assert clean_texts(spark, texts, keep_originals=False) == texts


def test_keep_originals_retains_first_duplicate(spark):
    text = "\n".join(random_text(random.Random(seed), 12) for seed in range(3))
    assert clean_texts(spark, [text] * 6) == [text, *[""] * 5]
    assert clean_texts(spark, [text] * 6, keep_originals=False) == [""] * 6


def test_null_and_blank_texts_are_unchanged(spark):
    texts = [None, "", " \n\n"] * 6
    assert clean_texts(spark, texts) == texts


@pytest.mark.parametrize("threshold", [15, 16, 300])
def test_min_documents_threshold_is_exact(spark, threshold):
    texts = [f"always\n{'nearly always' if i else ''}" for i in range(threshold)]
    actual = clean_texts(spark, texts, min_documents=threshold, keep_originals=False)
    assert actual == [text.removeprefix("always\n") for text in texts]
