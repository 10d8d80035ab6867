"""Request logs that can be handed to others."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import logformat as lf


def client_token(client: Column, secret: str) -> Column:
    """HMAC-SHA256 of each client under ``secret``, in hexadecimal.

    The secret travels inside the serialised function. As a literal it would
    show in query plans, and so in event logs.
    """
    if not secret:
        raise ValueError("the secret is empty, so anybody could compute the tokens")
    key = secret.encode()

    @F.pandas_udf("string")
    def token(clients: pd.Series) -> pd.Series:
        known = {c: hmac.new(key, c.encode(), hashlib.sha256).hexdigest() for c in clients.dropna().unique()}
        return clients.map(known)

    return token(client)


def pseudonymized_requests(requests: DataFrame, secret: str) -> DataFrame:
    """Every request without its address and query string.

    ``request_id, client_token, time_text, method, path, status, size_bytes``.
    Two rows have the same token exactly when their client (address with
    folded spelling) is the same. The same secret gives the same tokens in
    every run; without it nobody can work out the token of an address.
    """
    token = client_token(lf.client_key("ip"), secret).alias("client_token")
    return requests.select("request_id", token, "time_text", "method", lf.path_of("resource").alias("path"), "status", "size_bytes")
