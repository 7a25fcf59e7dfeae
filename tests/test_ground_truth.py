"""Tests for tool data, expectations and the evaluation set lifecycle. Malformed lines and files are synthetic."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from scoreloom import schemas
from scoreloom.jobs import eval_sets
from scoreloom.names import VACATION_TOOL, WEATHER_TOOL
from scoreloom.operators import tool_data
from scoreloom.sources.files import SetFolder, read_set_file
from scoreloom.sources.tables import Store
from tests.comparison import assert_same_rows
from tests.rows import (
    BOTH_TOOLS,
    make_user_messages,
    config,
    example,
    index_by_key,
    collect_rows,
    make_single_agent_tables,
    run_plan,
    make_eval_set_line,
    spec,
    make_tool_data_row,
    trace,
    make_upload_rows,
)

JANUARY = date(2026, 1, 15)


def test_eval_matrix_generates_seventeen_examples_for_four_cities(store_of):
    configs = [
        config(supported_locations=["old"]),
        config(supported_locations=["a", None, "b", "c", "d"]),
    ]
    configs += [
        config(agent_name="solo", supported_locations=["100%s"]),
        config(agent_name="idle", supported_locations=None),
    ]
    matrix = index_by_key(
        run_plan("eval_matrix", store_of(agent_configs=configs)),
        ("agent_name", "ordinal"),
    )

    assert Counter(agent for agent, _ in matrix) == {"bot": 17, "solo": 6}
    assert [matrix["bot", ordinal]["locations"] for ordinal in range(11, 17)] == [
        ["d"],
        ["a", "b"],
        ["a", "c"],
        ["tokyo"],
        [],
        ["d"],
    ]
    assert matrix["solo", 0]["example_id"] == "weather_only_100%s"


def test_expectations_are_derived_from_spec_and_month(store_of):
    specs = {
        1: spec(locations=[" ZELMORA\t", None, "nowhere"], expected_tools=BOTH_TOOLS),
        2: spec(locations=["öst-vik"], expected_tools=[None, VACATION_TOOL]),
        3: spec(locations=["Tokyo"], expected_behavior="unsupported_location"),
        4: spec(expected_behavior="improvise"),
        5: None,
    }
    store = store_of(
        **make_single_agent_tables(),
        eval_examples=[
            example(record_id=key, spec=value) for key, value in specs.items()
        ],
    )
    weather = "very cold and misty (avg -3c/27f, lows -9c)"

    assert index_by_key(
        run_plan("materialize_expectations", store),
        "record_id",
        "expected_facts",
        "expected_keywords",
    ) == {
        1: (
            [
                f"weather in  zelmora\t this month (january): {weather}",
                weather,
                "best months to visit  zelmora\t: november, december, january",
                "avoid: july. crowds.",
                "quiet lanes.",
            ],
            [" zelmora\t", "nowhere"],
        ),
        2: (["best months to visit öst-vik: ", "avoid: . ", ""], ["öst-vik"]),
        3: ([], ["tokyo", "zelmora", "port avel"]),
        4: ([], []),
        5: ([], []),
    }
    best_months = ["november", "december", "january"]
    for month, facts in {
        1: ["3c", "cold", "misty", *best_months],
        2: ["mild", "hail", *best_months],
        3: best_months,
    }.items():
        key_facts = run_plan("key_facts", store, as_of=date(2026, month, 1))
        assert index_by_key(key_facts, "record_id", "expected_key_facts") == {
            1: facts,
            2: [],
            3: [],
            4: [],
            5: [],
        }


def test_tool_replies_for_lookup_hits_and_misses(store_of):
    tool_calls = [
        (WEATHER_TOOL, " PORT avel"),
        (WEATHER_TOOL, None),
        (VACATION_TOOL, "zelmora"),
        (VACATION_TOOL, "%s"),
    ]
    spans = [
        None,
        *(
            {"name": name, "span_type": "TOOL", "argument": argument}
            for name, argument in tool_calls
        ),
    ]
    traces = [
        trace("t", spans=spans),
        trace("t", spans=spans),
        trace("stray", agent_name="unknown", spans=spans[1:2]),
    ]
    store = store_of(**make_single_agent_tables(), traces=traces)

    assert index_by_key(
        run_plan("weather_lookup", store) + run_plan("vacation_lookup", store),
        "position",
        "reply",
    ) == {
        0: "No weather data for ' PORT avel'. Supported cities: .",
        1: "Weather in  Port Avel this month (January): Hot and dry (avg 31C/88F).",
        2: "No weather data for ''. Supported cities: Zelmora, Port Avel.",
        3: "Best months to visit Zelmora: November, December, January. Quiet lanes. Months to avoid: July. Crowds.",
        4: "No vacation data for '%s'. Supported cities: Zelmora, Öst-Vik.",
    }


def test_unreadable_tool_files_are_reported_and_malformed_sections_are_empty(store_of):
    contents = {
        "cut": '{"weather_data": {"a": {"1": "x"}}',
        "list": "[]",
        "odd": '{"weather_data": [1], "vacation_data": 2}',
    }
    store = store_of(
        tool_data=[
            make_tool_data_row(),
            *(
                make_tool_data_row(data_file=name, content=text)
                for name, text in contents.items()
            ),
        ]
    )
    files_df = tool_data.parse_files(store.read("tool_data"))

    assert {
        row.data_file for row in tool_data.find_unreadable_files(files_df).collect()
    } == {"cut", "list"}
    assert (
        tool_data.weather_table(files_df).count(),
        tool_data.vacation_table(files_df).count(),
    ) == (3, 2)
    assert tool_data.travel_calendar(files_df).count() == 3 * 12


def test_uploaded_lines_are_validated_numbered_and_quarantined_once(
    spark, store_of, tmp_path
):
    stale_record = json.loads(make_eval_set_line()) | {
        "tags": {"example_id": "named"},
        "extra": 1,
    }
    stale_record["expectations"]["expected_facts"] = ["stale"]
    invalid_lines = [
        make_eval_set_line() + "}",
        "[]",
        make_eval_set_line(category=7),
        make_eval_set_line().replace('{"role"', 'null, {"role"'),
        make_eval_set_line().replace('{"role"', '"hello", {"role"'),
    ]
    store = store_of(
        **make_single_agent_tables(),
        eval_set_lines=make_upload_rows(
            " \t",
            *invalid_lines,
            json.dumps(stale_record),
            "",
            make_eval_set_line(locations=3),
        ),
    )
    quarantine = Store(spark, tmp_path)
    for _ in range(2):
        loaded_rows = collect_rows(
            eval_sets.load_sets(
                store.read("eval_set_lines"), store, JANUARY, quarantine
            )
        )

    expected_invalid = dict.fromkeys(range(2, 7), (False, None, None, None))
    expected_valid = {
        7: (True, 0, "named", ["3c", "cold", "misty"]),
        9: (True, 1, "row_1", []),
    }
    assert (
        index_by_key(
            loaded_rows,
            "line_no",
            "valid",
            "ordinal",
            "example_id",
            "expected_key_facts",
        )
        == expected_invalid | expected_valid
    )
    assert index_by_key(
        collect_rows(quarantine.read("rejected_lines")), "line_no", "raw_line"
    ) == dict(enumerate(invalid_lines, start=2))


def test_line_numbers_are_preserved_across_input_partitions(spark, settings, tmp_path):
    lines = ["" if index % 7 == 3 else f"line {index}" for index in range(400)]
    (tmp_path / "set.jsonl").write_text("\n".join(lines))
    with settings({"spark.sql.files.maxPartitionBytes": 300}):
        rows = collect_rows(read_set_file(spark, str(tmp_path / "set.jsonl"), "bot", 1))
    assert index_by_key(rows, "line_no", "raw_line") == dict(enumerate(lines, start=1))
    with pytest.raises(AnalysisException):
        read_set_file(spark, str(tmp_path / "missing.jsonl"), "bot", 1)


def test_merge_sets_upserts_and_is_idempotent(spark, store_of, tmp_path):
    examples = [
        example(0),
        example(4, messages=make_user_messages("Question 0?")),
        example(2, messages=None),
    ]
    lines = make_upload_rows(
        make_eval_set_line("new", category="a"),
        make_eval_set_line(category="b"),
        make_eval_set_line("newer"),
        make_eval_set_line("new", category="c"),
    )
    source = store_of(
        eval_examples=examples,
        eval_set_lines=lines
        + make_upload_rows("broken", make_eval_set_line(), set_id=2),
    )
    store = Store(spark, tmp_path).load_from(source, [schemas.EVAL_EXAMPLES])

    merged_df = eval_sets.merge_sets(store, source.read("eval_set_lines")).select(
        "*", "spec.category", "tags.example_id"
    )
    assert index_by_key(
        collect_rows(merged_df),
        ("set_id", "ordinal"),
        "action",
        "line_no",
        "category",
        "example_id",
    ) == {
        (1, 0): ("updated", 2, "b", "case_0"),
        (1, 2): ("kept", None, "weather", "case_2"),
        (1, 4): ("updated", 2, "b", "case_4"),
        (1, 5): ("inserted", 3, "weather", None),
        (1, 6): ("inserted", 4, "c", None),
        (2, 0): ("inserted", 2, "weather", None),
    }
    stored_rows = collect_rows(store.read("eval_examples"))
    assert len(index_by_key(stored_rows, "record_id")) == 6
    eval_sets.merge_sets(store, source.read("eval_set_lines"))
    assert_same_rows(collect_rows(store.read("eval_examples")), stored_rows)


def test_rebuilding_a_set_overwrites_only_that_agents_partition(
    spark, store_of, tmp_path
):
    set_folder = SetFolder(spark, tmp_path)
    two_agent_store = store_of(
        agent_configs=[config(), config(agent_name="a/b c")],
        tool_data=[make_tool_data_row()],
    )
    eval_sets.build_sets(two_agent_store, set_folder, JANUARY)
    single_city_store = store_of(
        agent_configs=[config(supported_locations=["öst-vik"])],
        tool_data=[make_tool_data_row()],
    )
    histogram_df = eval_sets.build_sets(
        single_city_store, set_folder, JANUARY, agent="bot"
    )

    assert [count for _, count in histogram_df.collect()] == [1] * 6
    assert Counter(
        row["agent_name"] for row in collect_rows(set_folder.read_lines())
    ) == {"bot": 6, "a/b c": 10}
    (output_file,) = Path(set_folder.path).glob("agent_name=bot/*.json")
    records = [
        json.loads(line)
        for line in output_file.read_text(encoding="utf-8").splitlines()
    ]
    assert [record["ordinal"] for record in records] == list(range(6))
    assert records[0]["inputs"] == {
        "messages": make_user_messages("What's the current weather like in Öst-Vik?")
    }
    assert records[0]["tags"]["tool_combo"] == WEATHER_TOOL
    with pytest.raises(FileNotFoundError):
        set_folder.read_lines("nobody")
    with pytest.raises(LookupError):
        eval_sets.build_sets(single_city_store, set_folder, JANUARY, agent="nobody")
