"""Shop settings that can be configured without code changes."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import time
from decimal import Decimal

from winback.domain import CHANNELS, EMAIL, SMS, WHATSAPP

# Cost per message for each channel.
CHANNEL_COSTS = {
    EMAIL: Decimal("0.001"),
    SMS: Decimal("0.01"),
    WHATSAPP: Decimal("0.02"),
}

MONEY_SCALE = 6


@dataclass(frozen=True)
class Settings:
    """Thresholds, costs and the daily run time.

    Attributes:
        very_high_views: minimum views for very high intent, which also requires an add-to-cart and a checkout.
        high_views: minimum views, plus an add-to-cart, for user-level high intent. Pairs need only the add-to-cart.
        margin_floor: minimum margin allowed after a discount, as a percentage of the discounted price.
        channel_costs: cost per message for each channel.
        revenue_target: target that the dashboard compares actual revenue against.
        daily_run_time: local time of day of the scheduled retention run.
        idle_days: days without an event after which an account is erased.
    """

    very_high_views: int = 10
    high_views: int = 5
    margin_floor: float = 20.0
    channel_costs: Mapping[str, Decimal] = field(default_factory=CHANNEL_COSTS.copy)
    revenue_target: Decimal = Decimal(50000)
    daily_run_time: time = time(9, 0)
    idle_days: int = 30

    def __post_init__(self) -> None:
        if min(self.very_high_views, self.high_views, self.idle_days) < 1:
            raise ValueError("view thresholds and idle days must be at least 1")
        if set(self.channel_costs) != set(CHANNELS):
            raise ValueError(f"channel_costs must price exactly {', '.join(CHANNELS)}")
        for amount in (*self.channel_costs.values(), self.revenue_target):
            if (
                not isinstance(amount, Decimal)
                or amount < 0
                or amount != round(amount, MONEY_SCALE)
            ):
                raise ValueError(
                    f"{amount!r} is not a non-negative Decimal of at most {MONEY_SCALE} places"
                )

    @classmethod
    def from_environment(cls, environ: Mapping[str, str] = os.environ) -> Settings:
        """Load settings, overriding defaults with ``WINBACK_<ATTRIBUTE>`` and ``WINBACK_COST_<CHANNEL>`` variables."""
        parsers = {
            "very_high_views": int,
            "high_views": int,
            "margin_floor": float,
            "revenue_target": Decimal,
            "daily_run_time": time.fromisoformat,
            "idle_days": int,
        }
        overrides = {
            name: parse(environ[env_var])
            for name, parse in parsers.items()
            if (env_var := f"WINBACK_{name.upper()}") in environ
        }
        costs = {
            channel: Decimal(environ.get(f"WINBACK_COST_{channel.upper()}", cost))
            for channel, cost in CHANNEL_COSTS.items()
        }
        return cls(channel_costs=costs, **overrides)


DEFAULTS = Settings()
