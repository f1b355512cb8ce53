"""Calls of a model from Spark tasks, once per row, with a record of the answers so that none has to be asked for again."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.sources.tables import read_if_present

SAVE_EVERY = 20


class _Answers:
    """The answers that one task has got, kept in a folder of its own where its next attempt finds them."""

    def __init__(self, folder: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        files = [f.path for f in self.store.get_file_info(fs.FileSelector(self.folder, allow_not_found=True))
                 if not f.base_name.startswith(("_", "."))]
        self.known = {}
        for path in files:
            self.known.update(zip(*pq.read_table(path, filesystem=self.store, partitioning=None).to_pydict().values()))
        self.unsaved = {}

    def add(self, event_id: int, reply: str) -> None:
        self.unsaved[event_id] = reply
        if len(self.unsaved) >= SAVE_EVERY:
            self.save()

    def save(self) -> None:
        if not self.unsaved:
            return
        table = pa.table({"event_id": pa.array(self.unsaved.keys(), pa.int64()), "reply": pa.array(self.unsaved.values(), pa.string())})
        name = f"{uuid.uuid4().hex}.parquet"
        self.store.create_dir(self.folder)
        pq.write_table(table, f"{self.folder}/_{name}", filesystem=self.store)
        self.store.move(f"{self.folder}/_{name}", f"{self.folder}/{name}")  # readers never see half a file
        self.unsaved = {}


def call_model(rows: DataFrame, call: Callable[[dict], str], inputs: Sequence[str], record: str | None = None) -> DataFrame:
    """The rows with ``reply`` and ``error``: what ``call`` answers, given the columns ``inputs`` as a dictionary.

    A call that raises or returns nothing has an ``error`` and no reply. ``record`` names a folder that all executors
    share and pyarrow can open. Answers are added to it as they come, so a repeated task, and any later run with the same
    record, calls only for rows without an answer. An executor that is lost takes at most its last 20 answers with it.
    """
    answered = read_if_present(rows.sparkSession, record) if record else None
    if answered is None:
        asked = rows.withColumn("_answer", F.lit(None).cast("string"))
    else:
        asked = rows.join(answered.groupBy("event_id").agg(F.min("reply").alias("_answer")), "event_id", "left")
    run_folder = f"{record}/run={uuid.uuid4().hex}" if record else None

    def ask(incident: dict) -> tuple[str | None, str | None]:
        try:
            reply = call({name: incident[name] for name in inputs})
        except Exception as failure:  # whatever a caller's function may raise
            return None, f"{type(failure).__name__}: {failure}"
        return reply, "the model gave no reply" if reply is None else None

    @F.pandas_udf("reply string, error string")
    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answers = _Answers(f"{run_folder}/task={TaskContext.get().partitionId()}") if run_folder else None
        try:
            for batch in batches:
                out = []
                for incident in batch.to_dict("records"):
                    event_id, error = incident["event_id"], None
                    reply = incident["_answer"] if isinstance(incident["_answer"], str) else None
                    if reply is None and answers:
                        reply = answers.known.get(event_id)
                    if reply is None:
                        reply, error = ask(incident)
                        if answers and reply is not None:
                            answers.add(event_id, reply)
                    out.append((reply, error))
                yield pd.DataFrame(out, columns=["reply", "error"])
        finally:
            if answers:
                answers.save()

    given = F.struct(*dict.fromkeys(["event_id", *inputs, "_answer"]))
    called = asked.withColumn("_called", answer.asNondeterministic()(given))  # so Spark never calls twice for one row
    return called.select(*rows.columns, "_called.reply", "_called.error")
