"""Prompting a chat model once per dialog, in parallel across the cluster.

The model is an external service reached through a client the caller
supplies: ``client_factory()`` returns a callable ``prompt -> reply``. One
client is made per task and reused for all of its rows; concurrency equals
the number of running tasks, so ``parallelism`` is also the rate limit.
Credentials stay inside the factory and never enter a column or a log.

Only the call itself runs in Python. Prompts and request bodies are built
with built-in expressions, and the transcript text is never interpreted as a
template, so percent signs, braces or backticks in it pass through intact.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from itertools import repeat
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.settings import NO_DATA_PHRASE, OFFER_KEYS


@dataclass(frozen=True)
class PromptTemplate:
    """A prompt in three literal pieces around the dialog id and transcript."""

    head: str
    middle: str
    tail: str = ""


def default_template(no_data: str = NO_DATA_PHRASE) -> PromptTemplate:
    keys = ", ".join(OFFER_KEYS)
    head = (
        "Ниже расшифровка разговора сотрудника банка с клиентом. Найди в ней, сколько "
        "другие банки берут за перевод денег за границу.\n"
        "Ответь только JSON-массивом объектов, по одному на каждое найденное предложение, "
        f"с ключами: {keys}.\n"
        "dialog_id — номер диалога, указанный ниже, целым числом; transfer_country — "
        "официальное название страны назначения; transfer_commission — комиссия в "
        "процентах числом, для диапазона — середина диапазона; competitor_bank — "
        "официальное название банка-конкурента; fx_control_cost — плата за валютный "
        "контроль, как названа; transfer_currency — валюта перевода; exchange_rate — "
        "по какому курсу считается перевод. Для неизвестного необязательного поля пиши "
        "\"NONE\".\n"
        "Тарифы нашего банка и переводы внутри страны не включай. Если в разговоре нет "
        "банка, страны и комиссии вместе, ответь ровно: "
        f"{no_data}\n\n"
        "Номер диалога: "
    )
    return PromptTemplate(head=head, middle="\nРасшифровка:\n", tail="\n")


def render_prompt(transcripts: DataFrame, template: PromptTemplate | None = None,
                  keys: tuple[str, ...] = ("dialog_id",)) -> DataFrame:
    """``keys`` and ``prompt``: the template filled with the id and transcript."""
    t = template or default_template()
    prompt = F.concat(
        F.lit(t.head),
        F.col("dialog_id").cast("string"),
        F.lit(t.middle),
        F.coalesce(F.col("full_dialog_text"), F.lit("")),
        F.lit(t.tail),
    )
    return transcripts.select(*keys, prompt.alias("prompt"))


def build_chat_request(prompts: DataFrame, model: str, temperature: float = 0.01, n: int = 1) -> DataFrame:
    """One chat-completion request per prompt: its fields and its JSON body.

    ``messages`` holds exactly one user message whose content is the prompt.
    """
    messages = F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content")))
    req = prompts.select(
        "dialog_id",
        F.lit(model).alias("model"),
        messages.alias("messages"),
        F.lit(int(n)).alias("n"),
        F.lit(float(temperature)).alias("temperature"),
    )
    return req.withColumn("body", F.to_json(F.struct("model", "messages", "n", "temperature")))


ANSWERED_AT_ONCE = 100  # rows whose replies are passed on together


def _few_rows(batches: Iterator) -> Iterator:
    """The rows of ``batches``, a few at a time: prompts are long, and a whole
    batch of them would be copied for its replies."""
    for pdf in batches:
        for first in range(0, len(pdf), ANSWERED_AT_ONCE):
            yield pdf.iloc[first : first + ANSWERED_AT_ONCE]
        del pdf  # before the next batch is read


def infer(prompts: DataFrame, client_factory: Callable[[], Callable[[str], str]],
          parallelism: int | None = None, prompt_col: str = "prompt") -> DataFrame:
    """Add ``reply`` from one model call per row; a failing call fails the task."""
    schema = T.StructType(prompts.schema.fields + [T.StructField("reply", T.StringType())])

    def call(batches):
        ask = client_factory()
        for pdf in _few_rows(batches):
            yield pdf.assign(reply=[ask(p) for p in pdf[prompt_col]])

    df = prompts.repartition(parallelism) if parallelism else prompts
    return df.mapInPandas(call, schema)


def infer_tolerant(prompts: DataFrame, client_factory: Callable[[], Callable[[str], str]],
                   parallelism: int | None = None, max_attempts: int = 3,
                   backoff_seconds: float = 0.0, prompt_col: str = "prompt",
                   made_col: str | None = None) -> DataFrame:
    """Like ``infer``, but a failure stays on its own row and the run goes on.

    Adds ``reply`` (NULL after the last failure), ``error`` (the last error,
    NULL on success) and ``attempts`` (calls made for the row, at most
    ``max_attempts``). ``made_col`` names a column of calls made for the row
    by an earlier run; they count towards both.
    """
    schema = T.StructType(
        prompts.schema.fields
        + [
            T.StructField("reply", T.StringType()),
            T.StructField("error", T.StringType()),
            T.StructField("attempts", T.IntegerType()),
        ]
    )

    def call(batches):
        ask = client_factory()
        for pdf in _few_rows(batches):
            replies, errors, attempts = [], [], []
            for p, made in zip(pdf[prompt_col], pdf[made_col] if made_col else repeat(0)):
                reply, error, n = None, None, int(made)
                while n < max_attempts:
                    n += 1
                    try:
                        reply, error = ask(p), None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if backoff_seconds and n < max_attempts:
                            time.sleep(backoff_seconds * n)
                replies.append(reply)
                errors.append(error)
                attempts.append(n)
            yield pdf.assign(reply=replies, error=errors, attempts=attempts)

    df = prompts.repartition(parallelism) if parallelism else prompts
    return df.mapInPandas(call, schema)
