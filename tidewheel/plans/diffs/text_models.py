"""Text model implementations: a client for a hosted model and an echo stub for dry runs."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from tidewheel.sources.web import http_text, call_with_retries


@dataclass(frozen=True)
class HostedModel:
    """Client for a completion endpoint that accepts ``prompt`` and ``max_tokens`` as JSON and returns ``choices``.

    Failed requests, such as rate-limited ones, are retried with increasing backoff.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_tokens: int = 2_000
    post: Callable[[str, bytes, Mapping[str, str]], str] = http_text
    attempts: int = 4

    def __call__(self, prompt: str, pass_no: int) -> str:
        payload = json.dumps(
            {"prompt": prompt, "max_tokens": self.max_tokens, "seed": pass_no}
        )
        headers = {"Content-Type": "application/json", **self.headers}
        response = call_with_retries(
            lambda: json.loads(self.post(self.url, payload.encode(), headers)),
            self.attempts,
        )
        return response["choices"][0]["text"]


def echo_model(prompt: str, pass_no: int) -> str:
    """Echo a suffix of the prompt, simulating failed, empty, short and long replies for dry runs."""
    reply_length = (len(prompt) + 37 * pass_no) % 200
    if reply_length >= 190:
        raise RuntimeError("The stand-in model failed on purpose")
    return prompt[max(len(prompt) - reply_length, 0) :]
