"""SQL expressions that parse the ``address`` column, formatted as ``door, street, area, city, state pincode, country``.

The number of leading segments varies, so segments are indexed from the right. Segments missing from a
short address are empty, and all parts of a null address are null.
"""

from leadgrid.settings import COUNTRY, STREET_WORDS

_COUNTRY, _STATE, _CITY, _AREA = 1, 2, 3, 4


def _raw_segment(from_right: int) -> str:
    """Return SQL that extracts a segment like ``split_part``, without splitting the whole address each time."""
    return (
        f"substring_index(substring_index(',' || address, ',', -{from_right}), ',', 1)"
    )


def _segment(from_right: int) -> str:
    return f"trim({_raw_segment(from_right)})"


def _segment_skipping_street_word(from_right: int) -> str:
    """Return SQL that extracts a segment, shifting one position left if the area segment is a bare street word."""
    street_words = ", ".join(f"'{word}'" for word in STREET_WORDS)
    return f"if({_segment(_AREA)} IN ({street_words}), {_segment(from_right + 1)}, {_segment(from_right)})"


# Staging columns. ``state`` is truncated at the first space of its segment, which normally has a leading space, so it
# is usually empty; ``pincode`` may match a plot number. STATE_AND_POSTCODE avoids both problems.
ADDRESS_PARTS = {
    "area": _segment_skipping_street_word(_AREA),
    "city": _segment(_CITY),
    "state": f"substring_index({_raw_segment(_STATE)}, ' ', 1)",
    "pincode": "regexp_substr(address, '[0-9]{6}')",
}

SEGMENT_BEFORE_AREA = _segment_skipping_street_word(_AREA + 1)


def _extract_suffix_group(group: int) -> str:
    extract_sql = (
        rf"regexp_extract({_segment(_STATE)}, r'\A([^0-9]+) ([0-9]{{6}})\z', {group})"
    )
    return f"if({_segment(_COUNTRY)} = '{COUNTRY}', nullif({extract_sql}, ''), NULL)"


# Both are null unless the address ends in a state name, a six-digit postcode and the country.
STATE_AND_POSTCODE = {
    "state_name": f"trim({_extract_suffix_group(1)})",
    "postcode": _extract_suffix_group(2),
}
