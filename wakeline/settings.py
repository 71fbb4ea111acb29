"""Job settings, read from environment variables named ``WAKELINE_<UPPERCASE_FIELD_NAME>``."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import datetime, timezone

from wakeline.operators.assembly import FRAGMENT_TIMEOUT_SECONDS
from wakeline.operators.gold import COMPLETENESS_THRESHOLD
from wakeline.operators.pairing import PAIR_TIMEOUT_SECONDS
from wakeline.sinks.hourly import RETENTION, TARGET_FILE_BYTES
from wakeline.sources.commits import COMMITS_PER_BATCH
from wakeline.streaming.gold import MMSI_GROUPS, Lifecycle
from wakeline.streaming.monitors import ALARM_PERCENT
from wakeline.streaming.runner import Schedule

ENV_PREFIX = "WAKELINE_"
MEGABYTE = 1024 * 1024


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("expected true or false")
    return text.lower() == "true"


_PARSERS = {
    bool: _parse_bool,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
    dict[str, str]: json.loads,
}


@dataclass(frozen=True)
class Settings:
    """Configuration for the command-line jobs. The README describes each setting."""

    output_folder: str = ""
    checkpoint_folder: str = ""
    input_folder: str = ""
    files_per_batch: int = 0
    commits_per_batch: int = COMMITS_PER_BATCH

    kafka_brokers: str = ""
    kafka_options: dict[str, str] = field(default_factory=dict, repr=False)
    source_topics: tuple[str, ...] = ("ais-terrestrial", "ais-satellite", "ais-roaming")
    ingest_topic: str = "ais.ingest"
    dead_letter_topic: str = "ais.parse.dlq"
    message_outputs: bool = True
    stamp_processing_time: bool = False

    rules: str = ""
    registry: str = ""
    fragment_limit_seconds: int = FRAGMENT_TIMEOUT_SECONDS
    pair_limit_seconds: int = PAIR_TIMEOUT_SECONDS
    verify_checksums: bool = True
    score_threshold: float = COMPLETENESS_THRESHOLD
    alarm_percent: float = ALARM_PERCENT

    drain: bool = False
    checkpoint_interval_seconds: float = 60
    restart_attempts: int = Schedule.restart_attempts
    restart_delay_seconds: float = Schedule.restart_delay_seconds

    target_file_mb: int = TARGET_FILE_BYTES // MEGABYTE
    retention_days: int = RETENTION.days
    restate_from: str = ""
    restate_until: str = ""

    table_prefix: str = "wakeline_"
    mmsi_groups: int = MMSI_GROUPS
    gold_hot_days: int = Lifecycle.hot.days
    gold_total_days: int = Lifecycle.total.days
    gold_versions: int = Lifecycle.versions

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "Settings":
        """Load settings from environment variables, using the defaults for any that are unset or blank."""
        overrides = {}
        for setting in fields(cls):
            env_var = ENV_PREFIX + setting.name.upper()
            if text := environment.get(env_var, "").strip():
                try:
                    overrides[setting.name] = _PARSERS.get(setting.type, setting.type)(
                        text
                    )
                except ValueError as error:
                    raise ValueError(f"{env_var}: {error}") from error
        return cls(**overrides)

    def required(self, name: str) -> str:
        """Return a required string setting, raising ``ValueError`` if it is empty."""
        if not getattr(self, name):
            raise ValueError(f"{ENV_PREFIX}{name.upper()} must be set")
        return getattr(self, name)

    def instant(self, name: str) -> datetime:
        """Parse a required setting as an ISO 8601 timestamp, assuming UTC if it has no time zone."""
        timestamp = datetime.fromisoformat(self.required(name))
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)

    def output(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.required('output_folder')}/{name}"

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a job's progress and state."""
        return f"{self.checkpoint_folder or self.output('checkpoints')}/{job_name}"

    @property
    def schedule(self) -> Schedule:
        """The trigger interval and restart policy."""
        interval = None if self.drain else self.checkpoint_interval_seconds
        return Schedule(interval, self.restart_attempts, self.restart_delay_seconds)

    @property
    def kafka(self) -> dict[str, str]:
        """The Kafka connection options."""
        return {"kafka.bootstrap.servers": self.kafka_brokers} | self.kafka_options
