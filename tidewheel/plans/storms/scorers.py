"""External scorers for storm features: a hosted endpoint client and an offline substitute."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pandas as pd

from tidewheel.plans.storms.model import SCALED_COUNT, STORM_INPUTS
from tidewheel.sources.web import http_text


@dataclass(frozen=True)
class HostedScorer:
    """Client for an endpoint that accepts JSON ``instances`` and returns ``predictions`` with a ``predicted_label``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_call: int = 500
    post: Callable[[str, bytes, Mapping[str, str]], str] = http_text

    def __call__(self, inputs: pd.DataFrame) -> list[list[str]]:
        labels = []
        for start in range(0, len(inputs), self.rows_per_call):
            instances = inputs.iloc[start : start + self.rows_per_call].to_dict(
                "records"
            )
            payload = json.dumps({"instances": instances}).encode()
            response = self.post(
                self.url, payload, {"Content-Type": "application/json", **self.headers}
            )
            labels += [
                prediction["predicted_label"]
                for prediction in json.loads(response)["predictions"]
            ]
        return labels


@dataclass(frozen=True)
class ThresholdScorer:
    """Offline scorer that predicts true when the scaled count plus its flag interaction terms exceeds a threshold."""

    threshold: float = 0.9

    def __call__(self, inputs: pd.DataFrame) -> list[list[str]]:
        totals = inputs[[SCALED_COUNT, *STORM_INPUTS]].sum(axis=1)
        return [["true" if total > self.threshold else "false"] for total in totals]
