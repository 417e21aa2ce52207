"""Run batch inference against external models.

A model is any picklable callable. Each task gets its own copy, so it can open a connection lazily and
reuse it.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewheel.operators.joins import force_sort_merge_join
from tidewheel.session import materialize, run_for_side_effects, get_default_task_count
from tidewheel.sources.tables import read_or_empty
from tidewheel.storage import Folder, open_folder

Scorer = Callable[[pd.DataFrame], Sequence[Sequence[str]]]
"""Takes a batch of model inputs and returns each row's labels, the most likely first."""

TextModel = Callable[[str, int], str | None]
"""Takes a prompt and a pass number and returns a reply."""

REPLY_FILE_SCHEMA = pa.schema(
    {
        "prompt_id": pa.string(),
        "pass_no": pa.int32(),
        "reply": pa.string(),
        "error": pa.string(),
    }
)
REPLY_SCHEMA = from_arrow_schema(REPLY_FILE_SCHEMA)
SAVE_EVERY_SECONDS = 10.0
SAVE_EVERY_REPLIES = 50_000


def score_rows(
    df: DataFrame, input_cols: Sequence[str], scorer: Scorer, output_col: str
) -> DataFrame:
    """Add the scorer's top label as the boolean column ``output_col``. Only ``input_cols`` leave the JVM.

    The job fails if the scorer raises or its top label is anything other than true or false.
    """

    @F.pandas_udf("array<string>")
    def predict_labels(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(list(scorer(batch)), dtype=object)

    top_label = F.lower(F.get(predict_labels(F.struct(*input_cols)), 0))
    error = F.raise_error(
        F.concat_ws(
            " ", F.lit("The scorer's first label is not true or false:"), top_label
        )
    )
    return df.withColumn(
        output_col,
        F.when(top_label.isin("true", "false"), top_label == "true").otherwise(error),
    )


def generate_text(
    prompts: DataFrame,
    keys: Sequence[str],
    model: TextModel,
    num_passes: int,
    checkpoint_dir: str,
) -> DataFrame:
    """Call ``model`` on each row's ``prompt`` once per pass, replacing it with ``pass_no``, ``reply`` and ``error``.

    A failed call produces a null reply and does not fail the job. Calls are slow and cost money, so tasks
    periodically save replies to ``checkpoint_dir``, and a rerun makes only the calls that have not succeeded.
    A call is identified by ``keys``, the prompt and the pass number.
    """
    spark = prompts.sparkSession
    folder = open_folder(spark, checkpoint_dir)
    prompts = prompts.withColumn(
        "prompt_id", F.sha2(F.to_json(F.struct(*keys, "prompt")), 256)
    )
    prompts = materialize(prompts, "prompts")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, flushed_at = [], time.monotonic()
        try:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                for pass_no in row["missing"]:
                    result = _call_model(model, row["prompt"], pass_no)
                    buffer.append(
                        {"prompt_id": row["prompt_id"], "pass_no": pass_no, **result}
                    )
                    if (
                        len(buffer) >= SAVE_EVERY_REPLIES
                        or time.monotonic() - flushed_at >= SAVE_EVERY_SECONDS
                    ):
                        _save_replies(folder, buffer)
                        buffer, flushed_at = [], time.monotonic()
        finally:
            _save_replies(folder, buffer)
        return iter(())

    completed = (
        read_or_empty(spark, checkpoint_dir, REPLY_SCHEMA)
        .where("error IS NULL")
        .groupBy("prompt_id")
    )
    completed = completed.agg(F.collect_set("pass_no").alias("finished"))
    missing = F.array_except(
        F.lit(list(range(1, num_passes + 1))), F.coalesce("finished", F.array())
    )
    pending = prompts.join(completed, "prompt_id", "left").select(
        "prompt_id", "prompt", missing.alias("missing")
    )
    pending = pending.where("array_size(missing) > 0").repartition(
        get_default_task_count(spark), "prompt_id"
    )
    run_for_side_effects(pending.mapInArrow(process_partition, "prompt_id string"))

    # A call may have been saved more than once. Deduplicate deterministically, preferring successes to failures.
    replies = (
        read_or_empty(spark, checkpoint_dir, REPLY_SCHEMA)
        .where(F.col("pass_no") <= num_passes)
        .groupBy("prompt_id", "pass_no")
        .agg(F.max(F.struct(F.isnull("error"), "reply", "error")).alias("answer"))
        .select("prompt_id", "pass_no", "answer.reply", "answer.error")
    )
    return prompts.join(force_sort_merge_join(replies), "prompt_id").drop(
        "prompt_id", "prompt"
    )


def _call_model(model: TextModel, prompt: str, pass_no: int) -> dict[str, str | None]:
    try:
        return {"reply": model(prompt, pass_no)}
    except Exception as exc:
        return {"error": f"{type(exc).__name__}: {exc}"}


def _save_replies(folder: Folder, replies: list[dict]) -> None:
    if replies:
        stream = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(replies, REPLY_FILE_SCHEMA), stream)
        folder.write(f"replies-{uuid.uuid4().hex}.parquet", [stream.getvalue()])
