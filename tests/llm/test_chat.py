"""Tests for spans with black-box templates, history rewriting and escaping, on synthetic turns."""

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.chat import ChatMarkup, Turn, format_conversations, render_samples
from lotwise.llm.chat_digests import digest_samples
from lotwise.llm.queries import compute_conversation_digests
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = ["<|im_end|>\n", "<|im_start|>", "probe", "%0A", "%25", *"<|\\\n%x🙂"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def extract_span_contents(text, spans):
    return [text[span.content_start : span.content_end] for span in spans]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=1, max_size=4
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_spans(turns):
    markup = ChatMarkup()
    ((text, rewritten, spans),) = render_samples(turns, markup)
    assert not rewritten and markup.parse(text) == turns
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
    assert list(map(markup.unescape, extract_span_contents(text, spans))) == [
        turn.text for turn in turns
    ]
    assert "".join(text[span.start : span.end] for span in spans) == text


def test_spans_align_when_template_numbers_and_trims_turns():
    def template(turns):
        lines = (
            f"{n} {role}: {text.strip()}</s>" for n, (role, text) in enumerate(turns)
        )
        return "<s>" + "".join(lines)

    turns = [Turn("user", " user "), Turn("assistant", ""), Turn("assistant", "</s>")]
    ((text, _, spans),) = render_samples(turns, template)
    assert extract_span_contents(text, spans) == ["user", "", "</s>"]
    assert text[spans[1].start : spans[1].end] == "1 assistant: </s>"


def test_history_rewriting_template_produces_multiple_samples(spark):
    def render_without_prior_reasoning(turns):
        *history, last = turns
        visible = [
            Turn(role, text.rpartition("</think>")[2]) for role, text in history
        ] + [last]
        return "".join(f"[{role}]{text}\n" for role, text in visible)

    messages = ["q1", "<think>a</think>r1", "q2", "<think>b</think>r2"]
    rows = [
        (1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(messages)
    ]
    samples_df = format_conversations(
        make_df(spark, TURN_SCHEMA, rows), render_without_prior_reasoning
    )
    first, second = samples_df.orderBy("sample").collect()
    assert (first.rewritten, second.rewritten) == (True, False)
    assert not first.whole and not second.whole
    assert second.text.startswith("[user]q1\n[assistant]r1\n")
    assert (
        extract_span_contents(first.text, first.turns)
        + extract_span_contents(second.text, second.turns)
        == messages
    )
    assert [turn.loss for turn in second.turns] == [False, True]


def test_short_conversation_is_one_sample_regardless_of_turn_numbering(spark):
    rows = [(1, None, "user", "c"), (1, 10**12, "assistant", "b"), (1, -7, "user", "a")]
    (sample,) = format_conversations(make_df(spark, TURN_SCHEMA, rows)).collect()
    assert sample.whole and extract_span_contents(sample.text, sample.turns) == [
        "a",
        "b",
        "c",
    ]


def build_digest_row(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript, len(loss_text), loss_digest


def test_edge_case_and_long_conversations_round_trip(spark):
    long_turns = [(("user", "assistant")[n % 2], f"<|{n}") for n in range(5000)]
    rows = [(1, n, *turn) for n, turn in enumerate(long_turns)]
    rows += [(2, None, "user", "last"), (2, 0, None, None), (2, 1, "user", "b")]
    rows += [(2, 1, "assistant", "a")] * 300 + [(None, -5, "assistant", "é" * 500_000)]
    edge_case_turns = [
        ("", ""),
        *[("assistant", "a")] * 300,
        ("user", "b"),
        ("user", "last"),
    ]
    turns_df = add_conflicting_columns(make_df(spark, TURN_SCHEMA, rows))
    assert_rows(
        compute_conversation_digests(turns_df).drop("formatted_chars"),
        [
            build_digest_row(1, long_turns),
            build_digest_row(2, edge_case_turns),
            build_digest_row(None, [rows[-1][2:]]),
        ],
    )
    assert compute_conversation_digests(turns_df.limit(0)).collect() == []


def test_digests_are_independent_of_chunking_and_sample_order(spark):
    turns = [(("user", "assistant")[n % 2], f"<|im_end|>{n}") for n in range(7)]
    rows = [
        (size, n, *turn) for size in range(1, 8) for n, turn in enumerate(turns[:size])
    ]
    samples_df = format_conversations(make_df(spark, TURN_SCHEMA, rows), part_turns=3)
    assert_rows(samples_df.filter("whole").select("conv_id"), [(1,), (2,), (3,)])
    assert_rows(
        digest_samples(samples_df.repartition(5, "text"), ChatMarkup()),
        [
            (*build_digest_row(size, turns[:size]), len(ChatMarkup()(turns[:size])))
            for size in range(1, 8)
        ],
    )
