"""Input tables as lists of dicts, with cached reference outputs for the stages that several tests use."""

from functools import cached_property

import pyarrow.parquet as pq

from tests.plain import records, sentences
from wakeline.operators.json_records import PARSED_FIELDS


class ReferenceTables:
    def __init__(self, folder: str) -> None:
        self._folder = folder

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self._folder}/{name}.parquet").to_pylist()

    @cached_property
    def codes(self):
        return records.build_code_sets(self["rule_enums"])

    @cached_property
    def lines(self):
        return sentences.parse_lines(self["raw_lines"])

    @cached_property
    def messages(self):
        return [
            message | sentences.validate_message(message["lines"])
            for message in sentences.assemble_messages(self.lines)[0]
        ]

    @cached_property
    def decoded(self):
        return [
            sentences.decode(message)
            for message in self.messages
            if not message["drop_reason"]
        ]

    @cached_property
    def bronze(self):
        return records.finish(self.decoded, self.codes)

    @cached_property
    def feed(self):
        return [
            row | records.parse_record(row["body"], PARSED_FIELDS)
            for row in self["ingest_feed"]
        ]
