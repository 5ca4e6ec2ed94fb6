"""Calls to the HTTP rate service. Answers are kept raw, to be read by ``operators.responses``."""

import http.client
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame

from spotbook.operators.responses import NOTICE_FIELDS, QUOTE_FIELD

_RESPONSE_SCHEMA = "profile_name string, pair string, http_status int, body string, received_at timestamp"
_TIMEOUT_SECONDS = 30


def http_get(url: str) -> tuple[int | None, str | None]:
    """Status and body of a response, or two nulls if nothing came back."""
    try:
        with urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as refusal:
        return refusal.code, refusal.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def _is_notice(body: str | None) -> bool:
    try:
        keys = json.loads(body).keys()
    except (AttributeError, RecursionError, TypeError, ValueError):
        return False
    return QUOTE_FIELD not in keys and not keys.isdisjoint(NOTICE_FIELDS)


@dataclass(frozen=True)
class RateService:
    """The service's address and key, and how many calls it may be sent at once."""

    base_url: str
    api_key: str = field(repr=False)
    connections: int = 4
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def url(self, pair: str) -> str:
        """The request for a pair's current rate."""
        base, _, quote = pair.partition("/")
        # The service's query parameters.
        parameters = {
            "function": "CURRENCY_EXCHANGE_RATE",
            "from_currency": base,
            "to_currency": quote,
            "apikey": self.api_key,
        }
        return f"{self.base_url}?{urllib.parse.urlencode(parameters)}"

    def poll(self, profiles: DataFrame) -> DataFrame:
        """One answer per ticker of each polled profile. Every action on the result calls again.

        A connection makes no further call once the service has answered it with a notice.
        """

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for profile, pair in batch.itertuples(index=False):
                    status, body = self.get(self.url(pair))
                    yield pd.DataFrame(
                        [(profile, pair, status, body, datetime.now(UTC))]
                    )
                    if status == http.HTTPStatus.TOO_MANY_REQUESTS or _is_notice(body):
                        return

        return (
            profiles.where("api_type = 'polled'")
            .selectExpr("profile_name", "explode(array_compact(tickers)) AS pair")
            .distinct()
            .repartition(self.connections, "pair")
            .mapInPandas(call, _RESPONSE_SCHEMA)
        )
