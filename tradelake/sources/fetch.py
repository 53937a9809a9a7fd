"""Requesting API pages and landing the raw responses.

Requests go out in rounds. A round sends every page that is due, in parallel, through
a *transport*, and lands the answers before anything is read from them, so no call is
ever repeated by a later step. The next round holds the pages whose answer was not
usable, with the next attempt number, and the further pages of every cell whose first
page has said how many there are.

A transport takes a DataFrame of requests (request_code, deal_month, page, attempt,
num_rows) and adds ``status`` and ``body``, both null where there is no answer.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.sources.responses import with_envelope
from tradelake.sources.tables import API_RESPONSES, LANDED_ANSWERS

Transport = Callable[[DataFrame], DataFrame]
# (request_code, deal_month, page, num_rows) -> (HTTP status, body text), None for no answer
Call = Callable[[str, str, int, int], tuple[int | None, str | None]]

REQUEST = ["request_code", "deal_month", "page", "attempt"]


def http_call(url: str, service_key: str, *, timeout: float = 30.0) -> Call:
    """Calls the apartment-sale endpoint at ``url``."""

    def call(code: str, month: str, page: int, num_rows: int) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({"serviceKey": service_key, "LAWD_CD": code, "DEAL_YMD": month,
                                        "pageNo": page, "numOfRows": num_rows})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                charset = resp.headers.get_content_charset() or "utf-8"
                return resp.status, resp.read().decode(charset)
        except (UnicodeDecodeError, LookupError):
            return 200, None  # unreadable text: requested again, then reported as a failure
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, TimeoutError):
            return None, None

    return call


def calling(call: Call, tasks: int | None = None) -> Transport:
    """A transport that makes one call for each request, spread over ``tasks`` tasks
    (by default as many as the session runs at once)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                status, body = call(request.request_code, request.deal_month, request.page, request.num_rows)
                yield pd.DataFrame([(*request, status, body)], columns=[*batch.columns, "status", "body"]).astype({"status": "Int32"})

    def send(requests: DataFrame) -> DataFrame:
        spread = requests.repartition(tasks or requests.sparkSession.sparkContext.defaultParallelism)
        return spread.mapInPandas(run, "request_code string, deal_month string, page int, attempt int, num_rows int, status int, body string")

    return send


def recorded(answers: DataFrame) -> Transport:
    """A transport that finds its answers in a table, to replay an earlier run: the row
    equal in request_code, deal_month, page and attempt."""
    return lambda requests: requests.join(answers.select(*REQUEST, "status", "body"), REQUEST, "left")


@dataclass
class Fetched:
    """Where a run's responses lie; ``responses`` has one row for each request made."""

    path: str
    responses: DataFrame
    rounds: int

    def unanswered(self) -> DataFrame:
        """Pages that no attempt got a usable answer for, with the number of attempts."""
        pages = self.responses.groupBy("request_code", "deal_month", "page").agg(
            F.min("retry").alias("failed"), F.max("attempt").alias("attempts"), F.max_by("status", "attempt").alias("last_status"))
        return pages.where("failed").drop("failed")


def fetch_responses(cells: DataFrame, transport: Transport, landing_dir: str, *, run_id: str | None = None, num_rows: int = 100,
                    retries: int = 12, not_before: str | None = None) -> Fetched:
    """Request every page of every cell (request_code, deal_month) and land the answers
    below ``landing_dir``, in a new folder for this run.

    Page 1 comes first; its usable answer gives the number of pages. A page is
    requested up to ``retries`` times again until an answer is usable. Rows have the
    layout of landed responses plus ``attempt`` and ``retry`` (whether the answer was
    not usable). Ids follow from ``run_id``, the cell, the page and the attempt, so a
    task that runs again lands the same ids. ``fetched_at`` is later than
    ``not_before``, even if the clock is behind.
    """
    spark, run_id = cells.sparkSession, run_id or uuid.uuid4().hex
    path = f"{landing_dir.rstrip('/')}/run-{run_id}"
    key = lambda *parts: F.xxhash64(F.lit(run_id), *parts).bitwiseAND(F.lit((1 << 63) - 1))
    now = F.localtimestamp()
    if not_before is not None:
        now = F.greatest(now, F.lit(not_before).cast("timestamp_ntz") + F.expr("interval 1 second"))
    due = cells.select("request_code", "deal_month", F.lit(1).alias("page"), F.lit(1).alias("attempt")).distinct()
    rounds = 0
    while True:
        answers = with_envelope(transport(due.withColumn("num_rows", F.lit(num_rows))))
        landed = (answers.withColumn("fetch_id", key("request_code", "deal_month"))
                  .withColumn("response_id", key("request_code", "deal_month", "page", "attempt"))
                  .withColumn("fetched_at", now).withColumn("landed_at", now).withColumn("retry", ~F.col("usable"))
                  .withColumn("pages", F.when(F.col("usable") & (F.col("page") == 1), F.ceil(F.col("total_count") / num_rows)).cast("int")))
        here = f"{path}/round={rounds}"
        landed.select(*(F.col(f.name).cast(f.dataType) for f in LANDED_ANSWERS), "pages").write.parquet(here)
        rounds += 1
        last = spark.read.parquet(here)
        again = last.where(F.col("retry") & (F.col("attempt") <= retries)).select(
            "request_code", "deal_month", "page", (F.col("attempt") + 1).alias("attempt"))
        further = last.where("pages > 1").select("request_code", "deal_month", F.explode(F.sequence(F.lit(2), "pages")).alias("page"),
                                                 F.lit(1).alias("attempt"))
        due = again.unionAll(further)
        if due.isEmpty():
            return Fetched(path, spark.read.schema(LANDED_ANSWERS).parquet(f"{path}/round=*"), rounds)


def as_landed(responses: DataFrame) -> DataFrame:
    """Fetched responses in the layout of the landed response table."""
    return responses.select(*(f.name for f in API_RESPONSES))
