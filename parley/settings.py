"""Business constants and the settings of one daily pricing run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

# Business line whose dialogs the pricing jobs read.
PRICING_SPLIT = "5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52"

# The bank that runs the job and its country: offers naming either are its own
# tariffs or domestic transfers, not competitors' prices.
HOME_BANK = "Банк Гранитный Мост"
HOME_COUNTRY = "Российская Федерация"

# The phrase the model is told to answer with when a dialog holds no offer.
NO_DATA_PHRASE = "Данные не найдены"

# Marker written for an optional mart field the reply did not give.
NONE_MARKER = "NONE"

# The keys every offer object carries, in mart order.
OFFER_KEYS = (
    "dialog_id",
    "transfer_country",
    "transfer_commission",
    "competitor_bank",
    "fx_control_cost",
    "transfer_currency",
    "exchange_rate",
)


@dataclass(frozen=True)
class PricingRun:
    """Settings of one daily run of the pricing job.

    ``as_of`` is the moment the run selects dialogs for; ``run_date`` names the
    run in the model-call log. Both are explicit so that a run can be repeated
    or back-filled without depending on the clock.
    """

    as_of: datetime
    run_date: date
    split: str = PRICING_SPLIT
    days: int = 7
    home_bank: str = HOME_BANK
    home_country: str = HOME_COUNTRY
    model: str = "chat-large-2"
    temperature: float = 0.01
    n: int = 1
    max_attempts: int = 3


def default_run() -> PricingRun:
    """The run the registered queries reproduce: 2026-01-11, selected at 15:30."""
    return PricingRun(as_of=datetime(2026, 1, 11, 15, 30), run_date=date(2026, 1, 11))


# Daily runs recorded in the model-call log, each started at 03:00 of its date.
RECORDED_RUN_DATES = (date(2026, 1, 9), date(2026, 1, 10), date(2026, 1, 11))
RUN_START_TIME = (3, 0)
