"""Client address helpers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_ip(address: Column) -> Column:
    """An address in one canonical text form; null when it is not a valid address.

    IPv4 as four decimal parts; leading zeros are dropped, not read as octal.
    IPv6 in the standard shortest form (lower-case hex, leading zeros dropped,
    the longest run of two or more zero groups written ``::``, leftmost on
    ties), also for addresses that end in an IPv4 part. A zone such as
    ``%eth0`` names a local interface and makes the address invalid. Runs on
    Arrow batches, once per distinct address of a batch; the function is
    defined here so it ships with the task and needs nothing on the workers.
    """
    @F.pandas_udf("string")
    def canonical(addresses: pd.Series) -> pd.Series:
        import ipaddress
        import re

        def one(text):
            if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text):
                parts = [part.lstrip("0") or "0" for part in text.split(".")]
                return ".".join(parts) if all(len(p) <= 3 and int(p) <= 255 for p in parts) else None
            try:
                groups = ipaddress.IPv6Address(text)
            except ValueError:
                return None
            if groups.scope_id is not None:
                return None
            words = [f"{int.from_bytes(groups.packed[i:i + 2]):x}" for i in range(0, 16, 2)]
            runs = re.finditer(r"(?<![^:])0(:0)+(?![^:])", ":".join(words))
            longest = max(runs, key=lambda run: len(run.group()), default=None)
            if longest is None:
                return ":".join(words)
            before, after = longest.string[:longest.start()], longest.string[longest.end():]
            return before.rstrip(":") + "::" + after.lstrip(":")

        known = {text: one(text) for text in addresses.dropna().unique()}
        return addresses.map(known)

    return canonical(address)
