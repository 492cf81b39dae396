"""Generate offer messages with a language model, persisting responses to avoid paying for duplicate requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from winback.domain import PAIR_KEY, PROMPT_COLUMNS
from winback.functions.times import timestamp_lit
from winback.operators.deliveries import digest
from winback.operators.messages import with_messages, with_prompts
from winback.plans.services import Service, waves, with_service_responses
from winback.sources.schemas import TIMESTAMP_TYPE, Table
from winback.sources.store import Store

MODEL_ANSWERS = Table.of(
    "model_answers",
    key=("run_at", *PAIR_KEY, "request"),
    divided_by="date(run_at)",
    run_at=TIMESTAMP_TYPE,
    user_id="string",
    product_id="string",
    request="binary",
    answer="string",
    error="string",
)


def generate_messages(
    store: Store, offers: DataFrame, run_at: datetime, model: Service | None = None
) -> DataFrame:
    """Add ``message_text``, its ``origin`` and the model's ``error``, if any, to a run's open offers.

    The model is called as ``client(system_prompt=..., user_prompt=...)``. If there is no model or a call fails, the
    message falls back to the template, so every offer gets one. Responses are persisted after each batch, so a
    restarted run sends only the remaining requests.
    """
    if model is None:
        return with_messages(
            offers.withColumns(
                dict.fromkeys(["answer", "error"], lit(None).cast("string"))
            )
        )
    join_keys = list(MODEL_ANSWERS.key)
    partitions = [run_at.date().isoformat()]
    requests = with_prompts(offers).withColumns(
        {"run_at": timestamp_lit(run_at), "request": digest(concat(*PROMPT_COLUMNS))}
    )
    pending = requests.select(*join_keys, *PROMPT_COLUMNS).join(
        store.read_parts(MODEL_ANSWERS, partitions), join_keys, "left_anti"
    )
    for batch in waves(pending, model, PAIR_KEY):
        responses = with_service_responses(batch, model, PROMPT_COLUMNS).select(
            *MODEL_ANSWERS.columns
        )
        store.publish(append=[store.stage(MODEL_ANSWERS, responses)])
    offers_with_responses = requests.join(
        store.read_parts(MODEL_ANSWERS, partitions), join_keys, "left"
    )
    return with_messages(
        offers_with_responses.select(*offers.columns, "answer", "error")
    )
