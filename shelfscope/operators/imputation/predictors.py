"""Predictors and failover between them.

This module is pickled by value and runs on the executors, so it imports only the standard library.
"""

import contextlib
import itertools
import json
import logging
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from email.utils import parsedate_to_datetime
from http import HTTPStatus

log = logging.getLogger(__name__)

# Permanent client errors: retrying the same request cannot succeed.
NON_RETRYABLE_STATUSES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
)

Predictor = Callable[[str, Mapping[str, str]], Mapping[str, str | None]]
"""Takes a target field and product names by key, and returns predictions for some or all keys, or raises."""


def predict_in_batches(
    requests: Iterable[tuple[str, str, str]],
    predictors: Sequence[Predictor],
    batch_size: int,
) -> Iterator[tuple[str, str, str, str | None]]:
    """Yield each ``(target, key, product name)`` with its prediction from the first predictor that succeeds.

    Keys that the predictor omits and batches on which every predictor fails are skipped, and retried on the next run.
    """
    for target, group in itertools.groupby(requests, key=lambda request: request[0]):
        while names := {
            key: name for _, key, name in itertools.islice(group, batch_size)
        }:
            predictions = _predict_with_failover(predictors, target, names)
            yield from (
                (target, key, name, predictions[key])
                for key, name in names.items()
                if key in predictions
            )


def _predict_with_failover(
    predictors: Sequence[Predictor], target: str, names: Mapping[str, str]
) -> dict[str, str | None]:
    failures = []
    for predictor in predictors:
        try:
            return {
                key: value if isinstance(value, str) else None
                for key, value in predictor(target, names).items()
            }
        except Exception as error:
            failures.append(error)
    log.warning(
        "No predictor answered %d keys for %s: %r", len(names), target, failures
    )
    return {}


def unavailable_predictor(target: str, names: Mapping[str, str]) -> Mapping[str, str]:
    """Simulate a model outage, for testing failover."""
    raise ConnectionError("the model is unavailable")


def word_predictor(target: str, names: Mapping[str, str]) -> Mapping[str, str]:
    """Predict with an offline heuristic for dry runs, skipping keys that contain Arabic characters.

    Uses a key's first word as the brand, its last word as the subcategory and its longest word as the category.
    """

    def select_word(words: list[str]) -> str:
        return {"product_brand": words[0], "product_subcategory": words[-1]}.get(
            target, max(words, key=len)
        )

    return {
        key: select_word(key.split(" "))
        for key in names
        if not any(0x600 <= ord(char) <= 0x6FF for char in key)
    }


def post_json(url: str, api_key: str, request: dict, timeout: float) -> dict:
    """Send a JSON request with a bearer token and return the JSON response."""
    headers = {
        "Authorization": f"Bearer {api_key}",
        "Content-Type": "application/json",
        "User-Agent": "shelfscope",
    }
    http_request = urllib.request.Request(url, json.dumps(request).encode(), headers)
    with urllib.request.urlopen(http_request, timeout=timeout) as response:
        return json.load(response)


def _parse_retry_after(error: urllib.error.HTTPError) -> float:
    """Parse ``Retry-After`` (a number or an HTTP date) into a delay in seconds, or 0 if it is missing or invalid."""
    value = error.headers.get("Retry-After", "")
    with contextlib.suppress(ValueError):
        return float(value)
    with contextlib.suppress(ValueError):
        return parsedate_to_datetime(value).timestamp() - time.time()
    return 0


def parse_reply(content: str) -> dict[str, str | None]:
    """Parse predictions from the first JSON array of objects in a reply, ignoring any surrounding JSON or text."""
    for match in re.finditer(r"\[\s*(?:null\s*,\s*)*[{\]]", content):
        with contextlib.suppress(ValueError):
            items, _ = json.JSONDecoder().raw_decode(content, match.start())
            pairs = [
                (item.get("input_key"), item.get("predicted_value"))
                for item in items
                if isinstance(item, dict)
            ]
            predictions = {key: value for key, value in pairs if isinstance(key, str)}
            return {
                key: value.strip().lower() if isinstance(value, str) else None
                for key, value in predictions.items()
            }
    raise ValueError("the reply holds no list of answers")


@dataclass
class ChatModel:
    """A predictor that calls a hosted language model through a chat-completions endpoint.

    Configure one instance per model and API key to fail over between them. A model is never permanently disabled:
    every batch tries it again, except during the cooldown from a long ``Retry-After``.

    Attributes:
        url: Full URL of the endpoint.
        model: Model name to request from the endpoint.
        key_variable: Executor environment variable that holds the API key, which keeps the key out of the query plan.
        max_wait: Maximum seconds that one batch may wait on rate limits before failing over.
        retries: Maximum retries per batch for other errors. A model whose previous batch failed gets a single attempt.
        first_pause: Initial backoff in seconds. It doubles after each retry, up to ``longest_pause``.
    """

    url: str
    model: str
    key_variable: str
    timeout: float = 60
    max_wait: float = 300
    retries: int = 3
    first_pause: float = 0.25
    longest_pause: float = 20
    post: Callable[[str, str, dict, float], dict] = post_json
    _healthy: bool = True
    _resting_until: float = 0

    def __call__(
        self, target: str, names: Mapping[str, str]
    ) -> Mapping[str, str | None]:
        if time.time() < self._resting_until:
            raise ConnectionError(f"{self.model} has asked not to be called yet")
        api_key = os.environ[self.key_variable]
        request = self._request(target, names)
        retries_left, self._healthy = self.retries if self._healthy else 0, False
        backoff, total_wait = self.first_pause, 0.0
        while True:
            delay = backoff
            try:
                response = self.post(self.url, api_key, request, self.timeout)
                predictions, self._healthy = (
                    parse_reply(response["choices"][0]["message"]["content"] or ""),
                    True,
                )
                return predictions
            except (OSError, ValueError, LookupError) as error:
                status = (
                    error.code if isinstance(error, urllib.error.HTTPError) else None
                )
                if status == HTTPStatus.TOO_MANY_REQUESTS:
                    delay = max(delay, _parse_retry_after(error))
                    if total_wait + delay > self.max_wait:
                        self._resting_until = time.time() + delay - self.max_wait
                        raise
                elif (
                    status in NON_RETRYABLE_STATUSES
                    or (retries_left := retries_left - 1) < 0
                ):
                    raise
            time.sleep(delay)
            backoff = min(2 * backoff, self.longest_pause)
            total_wait = total_wait + delay

    def _request(self, target: str, names: Mapping[str, str]) -> dict:
        system_prompt = (
            f"You label retail products whose names are English, Arabic or both. Give each product's "
            f"{target.removeprefix('product_')} in English, or null if you cannot tell. Reply only with JSON of the "
            'form {"predictions": [{"input_key": ..., "predicted_value": ...}]}, copying each input_key exactly.'
        )
        products = [
            {"input_key": key, "product_name": name} for key, name in names.items()
        ]
        return {
            "model": self.model,
            "temperature": 0,
            "response_format": {"type": "json_object"},
            "messages": [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": json.dumps(products, ensure_ascii=False)},
            ],
        }
