"""Test row builders with sensible defaults. All agents, cities, questions and answers are fictional."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from scoreloom.names import VACATION_TOOL, WEATHER_TOOL
from scoreloom.operators.pacing import Limits
from scoreloom.plans.catalog import PLANS
from scoreloom.schemas import TABLES
from scoreloom.sources.tables import Store

START = datetime(2026, 1, 10, 12, tzinfo=UTC)
BOTH_TOOLS = [WEATHER_TOOL, VACATION_TOOL]
FAST_LIMITS = Limits(requests_per_second=1000, backoff_units=0.001)

TOOL_FILE_CONTENT = {
    "weather_data": {
        "zelmora": {
            "1": "Very cold and misty (avg -3C/27F, lows -9C)",
            "2": "Mild with occasional hail",
        },
        "port avel": {"1": "Hot and dry (avg 31C/88F)"},
    },
    "vacation_data": {
        "zelmora": {
            "best_months": [11, 12, 1],
            "description": "Quiet lanes.",
            "avoid_months": [7],
            "avoid_reason": "Crowds.",
        },
        "öst-vik": {},
    },
}

_serial = itertools.count(1)


def after(**duration: float) -> datetime:
    return START + timedelta(**duration)


def config(**changes) -> dict:
    return {
        "entry_no": next(_serial),
        "agent_name": "bot",
        "endpoint_name": "bot-serving",
        "data_file": "towns.json",
        "tools": BOTH_TOOLS,
        "supported_locations": ["zelmora", "port avel"],
        "eval_dataset_table": "bot_cases",
        "input_usd_per_1m": 1.0,
        "output_usd_per_1m": 3.0,
    } | changes


def make_tool_data_row(**changes) -> dict:
    return {
        "data_file": "towns.json",
        "content": json.dumps(TOOL_FILE_CONTENT, indent=2),
    } | changes


def spec(**changes) -> dict:
    return {
        "category": "weather",
        "locations": ["zelmora"],
        "expected_tools": [WEATHER_TOOL],
    } | changes


def make_user_messages(question: str | None) -> list[dict]:
    return [{"role": "user", "content": question}]


def example(ordinal: int = 0, **changes) -> dict:
    return {
        "record_id": next(_serial),
        "set_id": 1,
        "ordinal": ordinal,
        "agent_name": "bot",
        "messages": make_user_messages(f"Question {ordinal}?"),
        "spec": spec(),
        "tags": {"example_id": f"case_{ordinal}", "category": "weather"},
    } | changes


def make_eval_set_line(question: str = "Question 0?", **changes) -> str:
    record = {
        "inputs": {"messages": make_user_messages(question)},
        "expectations": {"expectation_spec": spec(**changes)},
    }
    return json.dumps(record)


def make_upload_rows(*lines: str, set_id: int = 1) -> list[dict]:
    return [
        {"set_id": set_id, "line_no": line_no, "agent_name": "bot", "raw_line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def tracking_run(run_id: str = "run", **changes) -> dict:
    row = {
        "run_id": run_id,
        "agent_name": "bot",
        "set_id": 1,
        "run_source": "local",
        "dry_run": False,
    }
    return row | {"started_at": START} | changes


def usage(input_tokens=None, output_tokens=None, total_tokens=None) -> dict:
    return {
        "input_tokens": input_tokens,
        "output_tokens": output_tokens,
        "total_tokens": total_tokens,
    }


def make_payload(response="Cold and misty at -3 °C.", **changes) -> str:
    fields = {
        "latency_ms": 800.0,
        "usage": usage(1000, 100, 1100),
        "usage_source": "endpoint_reported",
    }
    return json.dumps({"response": response} | fields | changes)


def logged(name: str | None, value: str | None) -> dict:
    return {"assessment_name": name, "feedback": {"value": value}}


def trace(trace_id: str, ordinal: int | None = 0, **changes) -> dict:
    row = {
        "trace_id": trace_id,
        "run_id": "run",
        "ordinal": ordinal,
        "agent_name": "bot",
    }
    return row | {"request_time": START, "response": make_payload()} | changes


def call(
    ordinal: int = 0, attempt: int = 0, status: int | None = 200, **changes
) -> dict:
    return {
        "call_id": next(_serial),
        "run_id": "run",
        "ordinal": ordinal,
        "agent_name": "bot",
        "attempt": attempt,
        "sent_at": START,
        "messages": make_user_messages("How is the weather?"),
        "status": status,
        "latency_ms": 500.0,
        "body": '{"predictions": ["Cold and misty, 3C."]}',
    } | changes


def reply(judge: str, verdict: str | None, ordinal: int = 0, **changes) -> dict:
    row = {
        "reply_id": next(_serial),
        "run_id": "run",
        "ordinal": ordinal,
        "judge": judge,
        "verdict": verdict,
    }
    return row | {"replied_at": START} | changes


def make_run_row(run_id: str, **changes) -> dict:
    row = {
        "run_id": run_id,
        "agent_name": "bot",
        "started_at": START,
        "status": "SUCCESS",
    } | changes
    return {"run_date": row["started_at"].date()} | row


def result(
    run_id: str, example_id: str, overall_pass: bool | None = True, **changes
) -> dict:
    row = {
        "run_id": run_id,
        "agent_name": "bot",
        "example_id": example_id,
        "overall_pass": overall_pass,
    }
    return row | {"created_at": START, "run_date": START.date()} | changes


def score(
    run_id: str, example_id: str, scorer_name: str, pass_fail: str | None, **changes
) -> dict:
    row = {
        "run_id": run_id,
        "agent_name": "bot",
        "example_id": example_id,
        "scorer_name": scorer_name,
    }
    return (
        row
        | {
            "value": "any",
            "pass_fail": pass_fail,
            "created_at": START,
            "run_date": START.date(),
        }
        | changes
    )


def make_single_agent_tables() -> dict[str, list[dict]]:
    """Return the config, tool data and one tracking run for the agent 'bot', keyed by table name."""
    return {
        "agent_configs": [config()],
        "tool_data": [make_tool_data_row()],
        "tracking_runs": [tracking_run()],
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name].schema))


def append_table_file(
    folder: str | Path, table_name: str, data: list[dict] | pa.Table
) -> None:
    """Write a new Parquet part file to the table's directory."""
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir(exist_ok=True)
    arrow_table = (
        data if isinstance(data, pa.Table) else to_arrow_table(table_name, data)
    )
    pq.write_table(arrow_table, path / f"part-{next(_serial)}.parquet")


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    assert tables.keys() <= TABLES.keys()
    for name in TABLES:
        append_table_file(folder, name, tables.get(name, []))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_plan(name: str, store: Store, **kwargs) -> list[dict]:
    return collect_rows(PLANS[name](store.spark, store.folder, **kwargs))


def index_by_key(
    rows: list[dict], key: str | tuple[str, ...], *value_columns: str
) -> dict:
    """Map each row's key to its `value_columns`, or to the whole row if none are given. Keys must be unique."""

    def get_values(row: dict, columns: tuple[str, ...]):
        return (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[column] for column in columns)
        )

    key_columns = (key,) if isinstance(key, str) else key
    by_key = {
        get_values(row, key_columns): (
            get_values(row, value_columns) if value_columns else row
        )
        for row in rows
    }
    assert len(by_key) == len(rows), "a key is repeated"
    return by_key
