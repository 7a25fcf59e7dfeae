"""Backfill missing judge verdicts for recorded answers."""

from pyspark.sql import DataFrame

from scoreloom.operators.scorers import judges
from scoreloom.schemas import JUDGE_REPLIES
from scoreloom.sources.tables import Store


def judge_pending_requests(
    answers: DataFrame, store: Store, client: judges.JudgeClient
) -> DataFrame:
    """Send requests that have no verdict yet to the judge model, then log its replies to the store and return them.

    Failed requests stay pending, so rerunning the job retries only those.
    """
    replies_table = store.table(JUDGE_REPLIES).prepare()
    replies = client.ask(
        judges.get_pending_requests(
            judges.judge_requests(answers), replies_table.read()
        )
    )
    replies_table.append(replies)
    return replies
