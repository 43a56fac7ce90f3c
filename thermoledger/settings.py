"""Source and sink configuration for the service, with environment variable overrides."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from thermoledger.functions.times import RECENT_DAYS


@dataclass(frozen=True)
class TopicConfig:
    """Configuration for the topic that stations publish to.

    ``source`` is ``kafka``, with the brokers in ``address``, or ``folder``, with Parquet files of
    messages arriving under ``<address>/<name>``. ``start`` is ``latest`` or ``earliest`` and only
    applies to the first run; later runs resume from the checkpoint. ``options`` are passed through
    to the Spark source, for example ``maxOffsetsPerTrigger`` or Kafka's security settings.
    """

    source: str = "kafka"
    address: str = "localhost:9092"
    name: str = "temperatures"
    start: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class DatabaseConfig:
    """Connection settings and history table name for a PostgreSQL or Derby database."""

    url: str = ""
    user: str = "postgres"
    password: str = field(default="", repr=False)
    table: str = "readings"


@dataclass(frozen=True)
class Settings:
    """Top-level service configuration.

    ``state_folder`` is durable shared storage for tables and streaming checkpoints. The history is
    also stored there unless a database URL is set. ``as_of`` overrides the current time.
    """

    state_folder: str = ""
    topic: TopicConfig = TopicConfig()
    population_folder: str = "data"
    database: DatabaseConfig = DatabaseConfig()
    history_interval: str = "1 minute"
    recent_days: int = RECENT_DAYS
    as_of: datetime | None = None

    def with_environment(self, environment: Mapping[str, str] = os.environ) -> Settings:
        """Return a copy of these settings with environment variable overrides applied."""

        def read_overrides(**env_vars: str) -> dict[str, str]:
            return {
                key: environment[name]
                for key, name in env_vars.items()
                if name in environment
            }

        topic_overrides = read_overrides(
            source="TOPIC_SOURCE",
            address="KAFKA_BOOTSTRAP_SERVERS",
            name="TOPIC_NAME",
            start="TOPIC_START",
        )
        if topic_overrides.get("source", self.topic.source) == "folder":
            topic_overrides["address"] = environment.get(
                "TOPIC_FOLDER", self.topic.address
            )
        if "TOPIC_OPTIONS" in environment:
            topic_overrides["options"] = json.loads(environment["TOPIC_OPTIONS"])
        database_overrides = read_overrides(
            url="POSTGRESQL_URL", user="POSTGRESQL_USER", password="POSTGRESQL_PWD"
        )
        service_overrides = read_overrides(
            state_folder="STATE_FOLDER",
            population_folder="GEO_DATA_LOCATION",
            history_interval="HISTORY_INTERVAL",
        )
        if "AS_OF" in environment:
            service_overrides["as_of"] = datetime.fromisoformat(environment["AS_OF"])
        return replace(
            self,
            topic=replace(self.topic, **topic_overrides),
            database=replace(self.database, **database_overrides),
            **service_overrides,
        )
