"""The place test used by every location filter."""

from pyspark.sql import Column


def located_in(address: Column, place: str) -> Column:
    """True when the address holds ``place`` as a literal, case-sensitive substring.

    Street, district and city run together in an address, so word boundaries
    would be wrong: ``East Palo Alto`` and ``Stanford Ave`` both match. A null
    address gives null, which a filter treats as false.
    """
    return address.contains(place)
