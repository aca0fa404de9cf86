"""A made-up inspection API for tests: answers requests from a folder, without a network.

``records.json`` holds all records.  The source reports fewer than it has, as
when records are added during a pull, and refuses the first request for one page.
"""

from __future__ import annotations

import json
import os
from urllib.parse import parse_qs, urlparse

REFUSED_OFFSET = 3


def respond(url: str, headers: dict[str, str], timeout: float) -> tuple[int | None, str | None]:
    address = urlparse(url)
    query = {k: v[0] for k, v in parse_qs(address.query).items()}
    with open(f"{address.path}/records.json") as f:
        records = json.load(f)
    if headers != {"X-App-Token": "made up"} or timeout != 40:
        return 403, "no token"
    if "$select" in query:
        return 200, json.dumps([{"records": str(len(records) - 4)}])
    offset, limit = int(query["$offset"]), int(query["$limit"])
    refused = f"{address.path}/refused"
    if offset == REFUSED_OFFSET and not os.path.exists(refused):
        open(refused, "w").close()
        return None, None
    if os.path.exists(f"{address.path}/broken") and offset == 0:
        return 503, "{}"
    return 200, json.dumps(records[offset:offset + limit])
