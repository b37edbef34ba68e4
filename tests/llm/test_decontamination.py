"""Tests for benchmark decontamination, using injected leaks of synthetic questions."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmart.llm import decontamination, queries
from marketmart.llm.canonical import KIND_MASK, TokenKind, canonicalise, tokenize
from marketmart.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.compare import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    random_text,
    read_sample_column,
)
from tests.measure import measured

pytestmark = pytest.mark.side_by_side

QUESTION_TEMPLATE = (
    "{} walks {} {} every morning with {}. Later {} adds {} {} alone. "
    "How much farther does {} walk than {}?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Mara", 3, "km", "Ivo", "Mara", 2, "km", "Mara", "Ivo"
)


def leaks(
    spark, passages, items=(BENCHMARK_ITEM,), columns=("doc_id", "item_id")
) -> list[tuple]:
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}"
        for passage in passages
    ]
    return sorted(
        to_tuples(
            find_leaks(documents(spark, texts), benchmark(spark, items)), *columns
        )
    )


def get_token_kind(token: str) -> TokenKind:
    canonical_tokens = canonicalise([token]).by_token
    (is_slot,) = canonical_tokens.is_slot
    return (
        TokenKind(canonical_tokens.slots[0] & KIND_MASK) if is_slot else TokenKind.WORD
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aAbéÉßΣς12.,:/ -_\n$%語\U0001f600"), max_size=4))
def test_tokenize_matches_reference_regex(texts):
    pattern = r"[^\W\d_語]+|\d+(?:[.,:/]\d+)*|[$%語]"
    expected = [
        [token.casefold() for token in re.findall(pattern, text)] for text in texts
    ]
    hashes, *_, offsets = tokenize(texts)
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, expected))
    all_tokens = sum(expected, [])
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))
    assert canonicalise(texts).by_phrase.edges[-1] == len(all_tokens)


def test_classifies_tokens_by_kind():
    tokens_by_kind = {
        TokenKind.NUMBER: ["3", "1,200.50", "Twelve"],
        TokenKind.NAME: ["Mara", "McKay", "Éloi"],
        TokenKind.UNIT: ["km", "Miles", "$", "%"],
        TokenKind.WORD: ["walks", "How", "I", "LOUD", "語"],
    }
    assert all(
        get_token_kind(token) == kind
        for kind, tokens in tokens_by_kind.items()
        for token in tokens
    )


def test_detects_verbatim_reformatted_and_reparameterised_items(spark):
    passages = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper().replace(" ", "\n ").replace(".", "!!"),
        BENCHMARK_ITEM.title(),
        QUESTION_TEMPLATE.format(
            "Noor", "1,250.5", "miles", "Teo", "Noor", "nine", "miles", "Noor", "Teo"
        ),
        "nothing of the kind",
    ]
    matches = leaks(spark, passages, columns=("doc_id", "coverage", "reparameterised"))
    assert matches == [
        (0, 1.0, False),
        (1, 1.0, False),
        (2, 1.0, False),
        (3, 1.0, True),
    ]


def test_inconsistent_slot_values_do_not_match(spark):
    passages = [
        QUESTION_TEMPLATE.format(
            "Noor", 7, "miles", "Teo", "Teo", 4, "miles", "Noor", "Teo"
        ),
        QUESTION_TEMPLATE.format(
            "Noor", 7, "miles", "Noor", "Noor", 4, "miles", "Noor", "Noor"
        ),
        QUESTION_TEMPLATE.format(
            "Noor", 7, "miles", "Teo", "Noor", 4, "hours", "Noor", "Teo"
        ),
        QUESTION_TEMPLATE.format(1, "Noor", "miles", 2, 1, "Teo", "miles", 1, 2),
    ]
    assert leaks(spark, passages) == []


def test_multi_word_names_and_numbers_fill_one_slot(spark):
    ana, jean = "Ana Sofia Reyes", "Jean-Luc"
    multi_word = QUESTION_TEMPLATE.format(
        ana, "twenty-five", "km", jean, ana, "two hundred", "km", ana, jean
    )
    inconsistent = multi_word.replace(f"Later {ana}", "Later Sofia Ana Reyes")
    columns = ("doc_id", "coverage", "reparameterised")
    assert leaks(spark, [multi_word, inconsistent], columns=columns) == [(0, 1.0, True)]
    assert leaks(spark, [BENCHMARK_ITEM, multi_word], [multi_word], columns) == [
        (0, 1.0, True),
        (1, 1.0, False),
    ]


def test_detects_leak_when_heading_directly_precedes_name(spark):
    question = QUESTION_TEMPLATE.format(
        "Noor", 7, "miles", "Teo", "Noor", 4, "miles", "Noor", "Teo"
    )
    assert leaks(spark, [f"Exercise {question}".replace(".", "")]) == [(0, 0)]


def test_long_names_do_not_cause_false_positives_on_common_phrases(spark):
    prefix_template = "{} was born in {} on the {}"
    prefix = prefix_template.format(
        "Ana Sofia Reyes Ortiz", "San Juan Bautista", "Rio Grande"
    )
    item = f"{prefix} {random_text(random.Random(2), 20)}"
    assert leaks(
        spark, [prefix_template.format("Ivo", "Bonn", "Rhine"), prefix], [item]
    ) == [(1, 0)]


def test_phrases_do_not_cross_text_boundaries():
    by_phrase = canonicalise(["to Ana ", "", "Sofia Reyes, Teo"]).by_phrase
    assert by_phrase.offsets.tolist() == [0, 2, 2, 4]
    assert by_phrase.edges.tolist() == [0, 1, 2, 4, 5]


def test_partial_and_edited_copies_require_thirteen_matching_tokens(spark):
    words = random_text(random.Random(2), 40).split()
    edited = [*words[:9], "inserted", *words[9:18], *words[19:28]]
    passages = [" ".join(part) for part in (words[5:18], words[5:17], edited)]
    matches = leaks(spark, passages, [" ".join(words)], ("doc_id", "matched_tokens"))
    assert matches == [(0, 13), (2, 27)]


def test_short_items_match_in_full_and_numeric_items_only_verbatim(spark):
    items = [
        "Yes it is",
        "What is 17 times 4?",
        " ".join(map(str, range(20))),
        None,
        "",
    ]
    passages = [
        "Yes it is",
        "what is 9 times 2",
        items[2],
        " ".join(map(str, range(50, 90))),
    ]
    assert leaks(spark, passages, items * 2) == [(1, 1), (2, 2)]


def test_detects_mostly_numeric_questions_with_different_numbers(spark):
    mean_template = "Find the mean of {}, {}, {}, {}, {}, {} and {}."
    sum_template = "add {}, {}, {}, {} to {}, {}, {}, {} minus {}, {}, {}, {}"
    items = [
        template.format(*range(12, 60, 3)) for template in (mean_template, sum_template)
    ]
    passages = [
        template.format(*range(70, 90))
        for template in (mean_template, sum_template, "{}, " * 9 + "and 1")
    ]
    matches = leaks(
        spark, passages, items, ("doc_id", "item_id", "coverage", "reparameterised")
    )
    assert matches == [(0, 0, 1.0, True), (1, 1, 1.0, True)]


def test_detects_leak_despite_inconsistent_trailing_numbers(spark):
    item = f"{BENCHMARK_ITEM} 10, 11, 12, 13, 14, 15, 16, 16"
    question = QUESTION_TEMPLATE.format(
        "Noor", 7, "miles", "Teo", "Noor", 4, "miles", "Noor", "Teo"
    )
    assert leaks(spark, [f"{question} 20, 21, 22, 23, 24, 25, 26, 27"], [item]) == [
        (0, 0)
    ]


def test_very_short_items_with_values_match_verbatim(spark):
    assert leaks(spark, ["What is 17 + 4?", "What is 9 + 2?"], ["What is 17 + 4?"]) == [
        (0, 0)
    ]


def test_shortest_items_match_whole_sentences_and_tokenless_items_are_unsearchable(
    spark,
):
    question = "Who wrote Hamlet?"
    texts = [
        question,
        f"Quiz\nQ: {question.lower()} No idea.",
        "the one who wrote Hamlet died",
    ]
    items_df = benchmark(spark, [question, "?!", None])
    assert sorted(
        to_tuples(find_leaks(documents(spark, texts), items_df), "doc_id")
    ) == [(0,), (1,)]
    assert sorted(to_tuples(decontamination.find_unsearchable_items(items_df))) == [
        (1,),
        (2,),
    ]


def test_acronyms_and_names_in_any_case_fill_name_slots(spark):
    order_template = (
        "{0} shipped {1} servers to {2} last spring. How many did {2} send back to {0}?"
    )
    question = QUESTION_TEMPLATE.format(
        "Noor", 7, "miles", "Teo", "Noor", 4, "miles", "Noor", "Teo"
    )
    inconsistent = question.lower().replace("later noor", "later teo")
    passages = [
        order_template.format("AMD", 70, "ESA"),
        question.lower(),
        question.upper(),
        inconsistent,
    ]
    items = [BENCHMARK_ITEM, order_template.format("IBM", 40, "NASA")]
    assert leaks(spark, passages, items) == [(0, 1), (1, 0), (2, 0)]


@pytest.mark.parametrize("n_templates", [1, 2, None])
def test_shared_instruction_is_not_flagged_and_shuffle_scales_linearly(
    spark, n_templates
):
    rng, rows_shuffled = random.Random(3), []
    instruction = random_text(rng, 16)
    for n_items in (50, 400):
        templates = [random_text(rng, 4) for _ in range(n_templates or n_items)]
        items = [
            f"{instruction}. {templates[n % len(templates)]} {n}?"
            for n in range(n_items)
        ]
        with measured(spark) as metrics:
            matches = leaks(
                spark,
                [items[7], f"{items[7][:-1]}777?", *[instruction] * n_items],
                items,
            )
        assert (
            {doc_id for doc_id, _ in matches} == {0, 1}
            and (0, 7) in matches
            and len(matches) <= 3
        )
        rows_shuffled.append(metrics.rows_shuffled)
    assert rows_shuffled[1] < 1.5 * 8 * rows_shuffled[0]


def reference_slot_kind(token: str) -> str | None:
    kind_checks = {
        "number": token.isdigit(),
        "name": token.istitle(),
        "unit": token in ("km", "kg"),
    }
    return next((kind for kind, is_match in kind_checks.items() if is_match), None)


def matches_by_sliding_window(text: str, item: str) -> bool:
    """Return whether the text contains the whole item, with its slots filled consistently."""
    text_tokens = text.split()
    item_tokens = item.split()
    for start in range(len(text_tokens) - len(item_tokens) + 1):
        pairs = set(zip(item_tokens, text_tokens[start:]))
        names = [new for old, new in pairs if reference_slot_kind(old) == "name"]
        is_consistent = len(dict(pairs)) == len(pairs) and len(set(names)) == len(names)
        if is_consistent and all(
            (reference_slot_kind(a) or a) == (reference_slot_kind(b) or b)
            for a, b in pairs
        ):
            return True
    return False


def test_template_matching_agrees_with_sliding_window_reference(spark):
    rng = random.Random(4)
    value_pools = [["Ana", "Ivo", "Teo"], ["1", "2", "3"], ["km", "kg"]]
    templates = [
        [(word, rng.choice(value_pools)) for word in random_text(rng, 5).split()]
        for _ in range(8)
    ]

    def fill_template(template, noise_rate: float) -> str:
        slot_pools = (
            rng.choice(value_pools) if rng.random() < noise_rate else pool
            for _, pool in template
        )
        return " ".join(
            f"{word} {rng.choice(pool)}"
            for (word, _), pool in zip(template, slot_pools)
        )

    items = [fill_template(t, 0) for t in templates]
    passages = [fill_template(t, 0.1) for t in templates * 60]
    expected = [
        (doc_id, item_id)
        for doc_id, passage in enumerate(passages)
        for item_id, item in enumerate(items)
        if matches_by_sliding_window(passage, item)
    ]
    assert 30 < len(expected) < 300
    assert leaks(spark, map("{}.".format, passages), items) == expected


def test_recall_on_generated_reparameterisations_is_at_least_90_percent(spark):
    rng = random.Random(5)
    units = ["km", "miles", "hours", "dollars", "%", "kg"]

    def random_slot_value(kind: str) -> str:
        if kind == "n":
            return rng.choice(
                [str(rng.randrange(999)), "1,250.5", "twelve", "twenty-five"]
            )
        names = [
            *[random_text(rng, 1).title()] * 8,
            random_text(rng, 2).title(),
            random_text(rng, 1).upper(),
        ]
        return rng.choice(units if kind == "u" else names)

    def fill_template(template: str) -> str:
        values = {
            slot: random_slot_value(slot[0]) for slot in ("a", "b", "n1", "n2", "u")
        }
        # Retry on equal numbers: they count as one parameter, which cannot map to two values.
        return (
            fill_template(template)
            if values["n1"] == values["n2"]
            else f"{template.format_map(values)}?"
        )

    slots = ["{a}", "{n1} {u}", "{b}", "{n2}", "{a}"]
    templates = [
        " ".join(f"{random_text(rng, rng.randint(2, 6))} {s}" for s in slots)
        for _ in range(100)
    ]
    passages = [
        case_fn(fill_template(t))
        for t in templates
        for case_fn in (str, str, str, str.lower)
    ]
    matches = leaks(spark, passages, list(map(fill_template, templates)))
    assert all(doc_id // 4 == item_id for doc_id, item_id in matches)
    assert len(matches) >= 0.9 * len(passages)


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    assert leaks(spark, ["clean", BENCHMARK_ITEM]) == [(1, 0)]


def test_drops_long_document_with_leak_at_end(spark):
    docs_df = documents(
        spark,
        [
            f"{random_text(random.Random(1), 200_000)} {BENCHMARK_ITEM}",
            *EDGE_CASE_TEXTS,
        ],
    )
    clean_rows = to_tuples(
        drop_contaminated(docs_df, benchmark(spark, [BENCHMARK_ITEM]))
    )
    assert sorted(clean_rows) == list(enumerate(EDGE_CASE_TEXTS, 1))


def test_empty_benchmark_flags_nothing(spark):
    result_df = flag_contaminated(
        documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
    )
    assert to_tuples(result_df) == [(0, False, 0, None, None, None, None)]


def test_sample_data_matches_substring_search(spark, samples):
    items = [
        text.casefold()
        for text in read_sample_column(samples / "sf0.1", "benchmark").values()
    ]
    expected = {
        doc_id: sum(map(text.casefold().__contains__, items))
        for doc_id, text in read_sample_column(samples / "sf0.1", "documents").items()
    }
    result_df = queries.benchmark_contamination(spark, str(samples / "sf0.1"))
    assert dict(to_tuples(result_df, "doc_id", "n_items")) == expected
