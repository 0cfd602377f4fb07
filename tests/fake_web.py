"""Fake HTTP transport with scripted responses and a simulated clock, for offline tests."""

import json
import sys
from collections import Counter

from pyspark import cloudpickle

from tillhouse.sources.http import Response, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy token for tests.
TOKEN = "not-a-real-token"


class FakeTransport(Transport):
    """Replay each URL's responses in order, repeating the last. Unknown URLs get ``default``."""

    def __init__(self, script, default=Response(404), token=None):
        super().__init__()
        self.script = script
        self.default = default
        self.token = token
        self.turns = Counter()
        self.clock = 1_800_000_000.0

    def get(self, url, headers):
        self.clock += 1
        if self.token and headers.get("Authorization") != f"Bearer {self.token}":
            return Response(401)
        responses = self.script.get(url, [self.default])
        self.turns[url] += 1
        return responses[min(self.turns[url], len(responses)) - 1]

    def now(self):
        return self.clock

    def sleep(self, seconds):
        self.clock += seconds


def make_api_response(total_pages=None, *orders):
    return Response(200, None, json.dumps({"data": orders, "total_pages": total_pages}))
