"""Grammar of the signal tags in logger headers.

A power tag names the kW on one inverter DC input, for example
``BESS1 DC Input Power (kW) [Battery Inverter 1APCS1]``. Any other signal of an
enclosure carries its id in ``[Battery system <id>]``, for example
``SOC (%) [Battery system 1A1BAT3]``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from storagewatt.functions.patterns import anchored_whole, java_regex

# Default power tag grammar: input digit 1 or 2, then the inverter code (no ']').
DEFAULT_POWER_TAG_REGEX = (
    r"BESS(?P<input>[12]) DC Input Power \(kW\) \[Battery Inverter (?P<inv>[^\]]+)\]"
)
# Default enclosure reference: the id inside the first '[Battery system ...]'.
DEFAULT_BATTERY_SYSTEM_REGEX = r"\[Battery system (?P<eid>[^\]]*)\]"
# Well-formed enclosure id: digit, A or B, digit, 'BAT', digits (e.g. 1A1BAT3).
DEFAULT_ENCLOSURE_ID_REGEX = r"[0-9][AB][0-9]BAT[0-9]+"
# Token removed from inverter codes to give the inverter group (1APCS1 -> 1A1).
DEFAULT_INVERTER_TOKEN = "PCS"
# Text that marks a tag as meant to be DC input power, used to report near misses.
POWER_TAG_HINT = "DC Input Power"


@dataclass(frozen=True)
class TagGrammar:
    """The regexes that give tags their role; Python syntax with named groups."""

    power_tag_regex: str = DEFAULT_POWER_TAG_REGEX
    battery_system_regex: str = DEFAULT_BATTERY_SYSTEM_REGEX
    enclosure_id_regex: str = DEFAULT_ENCLOSURE_ID_REGEX
    inverter_token: str = DEFAULT_INVERTER_TOKEN

    def _power(self) -> tuple[str, int, int]:
        pattern, groups = java_regex(self.power_tag_regex)
        if "input" not in groups or "inv" not in groups:
            raise ValueError("power tag regex needs named groups 'input' and 'inv'")
        return anchored_whole(pattern), groups["input"], groups["inv"]

    def is_power_tag(self, tag: Column) -> Column:
        return tag.rlike(self._power()[0])

    def power_input(self, tag: Column) -> Column:
        pattern, group, _ = self._power()
        return F.regexp_extract(tag, pattern, group).try_cast("int")

    def power_inverter(self, tag: Column) -> Column:
        pattern, _, group = self._power()
        return F.regexp_extract(tag, pattern, group)

    def inverter_group(self, inverter: Column) -> Column:
        return F.replace(inverter, F.lit(self.inverter_token), F.lit(""))

    def _battery(self) -> tuple[str, int]:
        pattern, groups = java_regex(self.battery_system_regex)
        if "eid" not in groups:
            raise ValueError("battery system regex needs a named group 'eid'")
        return pattern, groups["eid"]

    def battery_system_id(self, tag: Column) -> Column:
        """Id in the first battery-system reference of the tag, null when there is none."""
        pattern, group = self._battery()
        return F.when(tag.rlike(pattern), F.regexp_extract(tag, pattern, group))

    def is_enclosure_id(self, eid: Column) -> Column:
        return eid.rlike(anchored_whole(java_regex(self.enclosure_id_regex)[0]))


def enclosure_group(eid: Column) -> Column:
    """Inverter group of a well-formed enclosure id: its first three characters."""
    return F.substring(eid, 1, 3)


def enclosure_number(eid: Column) -> Column:
    """Enclosure number: the digits after 'BAT' as an integer (BAT01 gives 1)."""
    return F.regexp_extract(eid, r"BAT([0-9]+)\z", 1).try_cast("int")
