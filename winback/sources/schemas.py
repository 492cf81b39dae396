"""Explicit schemas for all tables. Schemas are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PRICE_TYPE = "decimal(10,2)"
TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is measured in characters."""

    name: str
    type: str = "string"
    max_length: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class Table:
    """A table's name, columns and primary key.

    Attributes:
        divided_by: the SQL expression that the store partitions the table by, such as a date.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    divided_by: str | None = None

    @classmethod
    def of(
        cls,
        table_name: str,
        /,
        key: tuple[str, ...] = (),
        divided_by: str | None = None,
        **types: str,
    ) -> Table:
        """Define a table with nullable, unconstrained columns given as ``name=type``."""
        return cls(
            table_name,
            tuple(Field(name, dtype, nullable=True) for name, dtype in types.items()),
            key,
            divided_by,
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so Spark can optimize away joins and unions with it."""
        nulls = [f"CAST(NULL AS {field.type}) AS {field.name}" for field in self.fields]
        return spark.range(0).selectExpr(*nulls).limit(0)


_USER_ID = Field("user_id", max_length=36)
_PRODUCT_ID = Field("product_id", max_length=36)

USERS = Table(
    "users",
    (
        _USER_ID,
        Field("name", max_length=120),
        Field("email", max_length=200),
        Field("phone", max_length=30),
    ),
    key=("user_id",),
)
PRODUCTS = Table(
    "products",
    (
        _PRODUCT_ID,
        Field("name", max_length=200),
        Field("cost_price", PRICE_TYPE),
        Field("selling_price", PRICE_TYPE),
        Field("category", max_length=100),
    ),
    key=("product_id",),
)
EVENT_FIELDS = (
    _USER_ID,
    Field("session_id", max_length=36),
    _PRODUCT_ID,
    Field("event_type", max_length=30),
    Field("event_ts", TIMESTAMP_TYPE),
    Field("product_price", PRICE_TYPE),
    Field("product_category", max_length=100),
)
USER_EVENTS = Table(
    "user_events",
    (Field("event_id", "bigint"), *EVENT_FIELDS),
    key=("event_id",),
    divided_by="date(event_ts)",
)
SENT_OFFERS = Table(
    "sent_offers",
    (
        Field("offer_id", "bigint"),
        _USER_ID,
        _PRODUCT_ID,
        Field("discount_applied", "double"),
        Field("message_type", max_length=20),
        Field("channel", max_length=20),
        Field("message_text", nullable=True),
        Field("sent_at", TIMESTAMP_TYPE),
        Field("converted", "boolean"),
        Field("conversion_timestamp", TIMESTAMP_TYPE, nullable=True),
    ),
    key=("offer_id",),
    divided_by="date(sent_at)",
)
SHOP_TABLES = (USERS, PRODUCTS, USER_EVENTS, SENT_OFFERS)


def _build_feed_table(name: str, fields: tuple[Field, ...]) -> Table:
    return Table(
        name,
        (
            Field("row_id", "bigint"),
            *(Field(field.name, nullable=True) for field in fields),
        ),
    )


# Raw feeds: unvalidated string columns plus a row id that increases in delivery order.
USER_FEED = _build_feed_table("user_feed", USERS.fields)
PRODUCT_FEED = _build_feed_table("product_feed", PRODUCTS.fields)
EVENT_FEED = _build_feed_table("event_feed", EVENT_FIELDS)

OFFER_CONVERSIONS = Table.of(
    "offer_conversions", offer_id="bigint", converted_at=TIMESTAMP_TYPE
)
NOTIFICATION_LOG = Table.of(
    "notification_log",
    logged_at=TIMESTAMP_TYPE,
    channel_tag="string",
    recipient="string",
    message="string",
)
MODEL_REPLIES = Table.of(
    "model_replies",
    key=("reply_id",),
    reply_id="bigint",
    kind="string",
    user_id="string",
    product_id="string",
    replied_at=TIMESTAMP_TYPE,
    reply="string",
    failure="string",
)
DISCOUNT_TRIAL = Table.of(
    "discount_trial",
    key=("trial_id",),
    trial_id="bigint",
    user_id="string",
    product_id="string",
    assigned_at=TIMESTAMP_TYPE,
    held_out="boolean",
    discount_applied="double",
    bought="boolean",
)
JOURNEY_LINES = Table.of(
    "journey_lines",
    key=("line_id",),
    line_id="bigint",
    file_name="string",
    line_text="string",
)
CUSTOMER_JOURNEYS = Table.of(
    "customer_journeys",
    customer_id="string",
    customer_name="string",
    customer_segment="string",
    age_group="string",
    region="string",
    acquisition_channel="string",
    campaign_name="string",
    website_visit_date="date",
    page_views="int",
    product_viewed="int",
    add_to_cart="int",
    checkout_started="int",
    purchase_completed="int",
    purchase_value="double",
    session_duration="int",
    bounce_status="string",
    customer_feedback_score="int",
    customer_retention_status="string",
    funnel_stage="string",
    conversion_status="string",
)
