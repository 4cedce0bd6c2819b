"""Send prompts to a language model from the executors.

A *backend factory* is called once per partition on the executor and returns
a callable ``call(request)`` where ``request`` is a dict with the row's columns
plus ``system``, ``max_tokens`` and ``temperature``.  It returns the reply text,
or a dict of ``reply`` and what the model reports about it: ``finish_reason``
('length' when the reply was cut), ``prompt_tokens`` and ``completion_tokens``.  The
factory is where a user builds their own model client; credentials stay in
the factory's closure, never in a column or a plan.

Each task keeps up to ``open_requests`` calls open at once, so partitions
times open requests caps how many run together.  A call that raises is sent
again after a pause that doubles each time; what fails in the end is recorded
with its error, and the others go on.  Every action on the returned DataFrame
would call the model again, so the raw replies are stored once and everything
downstream reads the stored table.  With a ``journal`` folder, each reply is
also kept in a file of its own the moment it arrives, so a task or run that is
lost loses no answer: :func:`read_journal` gives them back.

:func:`replay_backend` answers from a recorded reply carried in the row,
which re-runs an analysis offline from an earlier run's replies.
"""

from __future__ import annotations

import datetime as dt
import json
import posixpath
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, as_completed, wait

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from codetrawl.operators.prompts import SYSTEM_MESSAGE
from codetrawl.schemas import MODEL_CALLS
from codetrawl.sources.files import filesystem

Backend = Callable[[dict], str | dict]
BackendFactory = Callable[[], Backend]

# Request settings of a review call.
MAX_TOKENS = 8192
TEMPERATURE = 0.1

CALL_COLUMNS = [f.name for f in MODEL_CALLS.fields]


def replay_backend(column: str = "recorded_reply") -> BackendFactory:
    """A backend that returns the reply recorded in ``column`` of the row."""
    def factory() -> Backend:
        def call(request: dict) -> str:
            reply = request.get(column)
            if reply is None:
                raise RuntimeError("no recorded reply for this notebook")
            return reply
        return call
    return factory


def replay_calls_backend(replies: str = "replies", finish_reasons: str = "finish_reasons") -> BackendFactory:
    """A backend that answers a notebook's n-th request as its n-th recorded call was.

    The row's two array columns hold the calls.  A call without a reply, and
    one beyond the last, fails as it would in transport.
    """
    def factory() -> Backend:
        def call(request: dict) -> dict:
            n = request["attempt"] - 1
            if n >= len(request[replies]) or request[replies][n] is None:
                raise ConnectionError("no reply came")
            return {"reply": request[replies][n], "finish_reason": request[finish_reasons][n]}
        return call
    return factory


def _caller(factory: BackendFactory, settings: dict, columns: list[str], attempts: int, pause: float,
            open_requests: int, journal: tuple | None):
    def send(call: Backend, request: dict) -> dict:
        for attempt in range(1, attempts + 1):
            row = dict.fromkeys(columns) | {
                "call_id": uuid.uuid4().int >> 65, "run_id": settings["run_id"], "attempt": attempt,
                "model": settings["model"], "notebook_path": request["notebook_path"],
                "source_digest": request.get("source_digest"), "requested_at": dt.datetime.now(dt.timezone.utc)}
            try:
                answer = call(request | settings | {"attempt": attempt})
                row |= {"finish_reason": "stop"} | (answer if isinstance(answer, dict) else {"reply": answer})
                row["received_at"] = dt.datetime.now(dt.timezone.utc)
                break
            except Exception as exc:
                row["error"] = f"{type(exc).__name__}: {exc}"
                if attempt < attempts:
                    time.sleep(pause * 2 ** (attempt - 1))
        if journal:
            fs, folder = journal
            text = json.dumps(row, default=lambda at: at.isoformat(timespec="microseconds"))
            with fs.open_output_stream(posixpath.join(folder, f".{row['call_id']}")) as f:
                f.write(text.encode())
            fs.move(posixpath.join(folder, f".{row['call_id']}"), posixpath.join(folder, f"{row['call_id']}.json"))
        return row

    def run(requests: Iterator[Row]) -> Iterator[dict]:
        call = factory()
        with ThreadPoolExecutor(open_requests) as pool:
            waiting: set[Future] = set()
            for request in requests:
                if len(waiting) == open_requests:
                    done, waiting = wait(waiting, return_when=FIRST_COMPLETED)
                    yield from (answer.result() for answer in done)
                waiting.add(pool.submit(send, call, request.asDict()))
            yield from (answer.result() for answer in as_completed(waiting))
    return run


def run_inference(prompts: DataFrame, factory: BackendFactory, model: str,
                  partitions: int, max_tokens: int = MAX_TOKENS,
                  temperature: float = TEMPERATURE, run_id: int = 1, attempts: int = 1,
                  pause: float = 1.0, open_requests: int = 1, journal: str | None = None) -> DataFrame:
    """One model call per prompt row, tried again up to ``attempts`` times if it fails.

    ``prompts`` needs notebook_path, language and prompt; other columns are
    handed to the backend as part of the request, with the number of the
    ``attempt``.  Rows are spread over ``partitions`` tasks by a hash of the
    path, so a hot folder does not land in one task.  The first repeated
    attempt waits ``pause`` seconds.  With more than one of ``open_requests``,
    the backend is called from several threads.  Rows reach a task a few
    megabytes at a time, so its memory doesn't grow with the prompts it sends.
    """
    spread = prompts.repartition(partitions, "notebook_path")
    settings = {"system": SYSTEM_MESSAGE, "model": model, "max_tokens": max_tokens, "temperature": temperature,
                "run_id": run_id}
    place = journal and filesystem(journal)
    if place:
        place[0].create_dir(place[1], recursive=True)
    calls = spread.rdd.mapPartitions(_caller(factory, settings, CALL_COLUMNS, attempts, pause, open_requests, place))
    return prompts.sparkSession.createDataFrame(calls, MODEL_CALLS)


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    """The calls kept in a journal, those without a reply included."""
    fs, folder = filesystem(journal)
    fs.create_dir(folder, recursive=True)
    return spark.read.schema(MODEL_CALLS).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(journal)


def review_all(prompts: DataFrame, factory: BackendFactory, model: str, partitions: int, journal: str,
               **settings) -> DataFrame:
    """Send every prompt that the journal holds no reply for, and return the last call of each notebook.

    ``settings`` are those of :func:`run_inference`.  A later call with the
    same journal sends only what is still without a reply.
    """
    spark = prompts.sparkSession
    answered = read_journal(spark, journal).where("reply IS NOT NULL").select("notebook_path")
    due = prompts.join(answered, "notebook_path", "left_anti")
    run_inference(due, factory, model, partitions, journal=journal, **settings).write.format("noop").mode("overwrite").save()
    calls = read_journal(spark, journal)
    last = F.max_by(F.struct(*[c for c in calls.columns if c != "notebook_path"]),
                    F.struct(F.col("reply").isNotNull(), "requested_at", "call_id"))
    return calls.groupBy("notebook_path").agg(last.alias("c")).select("notebook_path", "c.*")
