"""Reverse-geocoder replies: JSON bodies with ``address.postcode``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.json_text import is_json

FOUND, NOT_FOUND, FAILED = "found", "not_found", "failed"


def reply_postcode(body: Column | str) -> Column:
    """The text at ``address.postcode`` of a valid JSON body, else NULL."""
    body = F.col(body) if isinstance(body, str) else body
    return F.when(is_json(body), F.try_variant_get(F.try_parse_json(body), "$.address.postcode", "string"))


def reply_outcome(status: Column | str, body: Column | str, postcode: Column | str) -> Column:
    """'found' with a postcode, 'not_found' for a valid 200 reply without one,
    'failed' for other statuses, missing bodies and bodies that are not JSON.
    Failures are kept apart from misses so that outages are retried."""
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body
    postcode = F.col(postcode) if isinstance(postcode, str) else postcode
    valid = is_json(body)
    return (
        F.when(postcode.isNotNull(), F.lit(FOUND))
        .when((status == 200) & valid, F.lit(NOT_FOUND))
        .otherwise(F.lit(FAILED))
    )
