"""Validation rules, their bounds, and the bitmask that records which rules a row violates."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when

# A bigint bitmask with one bit set per violated rule, in rule set order.
FAULTS = "faults"
_MAX_RULES = 63


@dataclass(frozen=True)
class Bounds:
    """Inclusive limits for a valid reading. The defaults fit the fleet's service area."""

    latitude: tuple[float, float] = (45, 46)
    longitude: tuple[float, float] = (-123, -122)
    min_meters: float = 0
    satellites: tuple[float, float] = (3, 31)
    max_act_time: float = 86400
    max_speed: float = 40


class Scope(Enum):
    """The columns a rule depends on, which determine how early it can be evaluated."""

    ROW = "the typed fields of one reading"
    BATCH = "also `repeated`, true if the batch holds a duplicate of the reading"
    TRIP = "also `delta_meters`, `delta_seconds`, `raw_speed` and `speed`"


@dataclass(frozen=True)
class Rule:
    """A validation rule, violated when its SQL condition is true. A null condition passes."""

    code: str
    name: str
    broken_when: str
    scope: Scope = Scope.TRIP


@dataclass(frozen=True)
class RuleSet:
    """A collection of validation rules, in reporting order."""

    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        codes = [rule.code for rule in self.rules]
        if len(set(codes)) < len(codes):
            raise ValueError(f"rule codes must be unique: {codes}")
        if len(codes) > _MAX_RULES:
            raise ValueError(f"a rule set holds at most {_MAX_RULES} rules")

    @classmethod
    def standard(cls, bounds: Bounds = Bounds()) -> "RuleSet":
        """Build the ten rules that every load applies."""
        required_columns = (
            "vehicle_id",
            "trip_id",
            "opd_date",
            "act_time",
            "latitude",
            "longitude",
        )
        rules = (
            Rule(
                "V1",
                "required",
                " OR ".join(f"{name} IS NULL" for name in required_columns),
                Scope.ROW,
            ),
            Rule(
                "V2",
                "latitude",
                _null_or_outside("latitude", bounds.latitude),
                Scope.ROW,
            ),
            Rule(
                "V3",
                "longitude",
                _null_or_outside("longitude", bounds.longitude),
                Scope.ROW,
            ),
            Rule(
                "V4",
                "meters",
                f"meters < {_double_literal(bounds.min_meters)}",
                Scope.ROW,
            ),
            Rule(
                "V5",
                "satellites",
                _null_or_outside("satellites", bounds.satellites),
                Scope.ROW,
            ),
            Rule(
                "V6",
                "act_time",
                f"act_time > {_double_literal(bounds.max_act_time)}",
                Scope.ROW,
            ),
            Rule(
                "V7",
                "speed",
                f"speed > {_double_literal(bounds.max_speed)}",
                Scope.TRIP,
            ),
            Rule("V8", "hdop", "hdop IS NOT NULL AND satellites IS NULL", Scope.ROW),
            Rule("V9", "unique", "repeated", Scope.BATCH),
            Rule("V10", "monotonic", "delta_seconds <= 0", Scope.TRIP),
        )
        return cls(rules)

    @classmethod
    def from_config(cls, config: Mapping) -> "RuleSet":
        """Build the standard rules with any ``bounds`` overrides, followed by ``added_rules``.

        For example ``{"bounds": {"max_speed": 30}, "added_rules": [{"code": "V11",
        "name": "reversing", "broken_when": "speed < 0"}]}``.
        """
        if unknown_keys := set(config) - {"bounds", "added_rules"}:
            raise ValueError(f"unknown rule settings: {sorted(unknown_keys)}")
        standard_rules = cls.standard(Bounds(**config.get("bounds", {})))
        return standard_rules.plus(
            *(Rule(**rule) for rule in config.get("added_rules", ()))
        )

    def __iter__(self) -> Iterator[Rule]:
        return iter(self.rules)

    def __getitem__(self, name_or_code: str) -> Rule:
        for rule in self.rules:
            if name_or_code in (rule.name, rule.code):
                return rule
        raise KeyError(
            f"no rule {name_or_code!r} among {[rule.name for rule in self.rules]}"
        )

    def plus(self, *rules: Rule) -> "RuleSet":
        """Return a new rule set with the given rules appended."""
        return RuleSet(self.rules + rules)

    def only(self, *names: str) -> "RuleSet":
        """Return a new rule set containing only the rules with the given names or codes."""
        return RuleSet(tuple(self[name] for name in names))

    def within(self, *scopes: Scope) -> list[Rule]:
        """Return the rules in any of the given scopes."""
        return [rule for rule in self.rules if rule.scope in scopes]

    def mask(self, *rules: Rule) -> int:
        """Return the ``FAULTS`` bitmask for the given rules."""
        return sum(1 << self.rules.index(rule) for rule in rules)

    def check(self, *scopes: Scope) -> Column:
        """Evaluate the rules in the given scopes and return their ``FAULTS`` bits."""
        bit_exprs = [
            f"IF({rule.broken_when}, {self.mask(rule)}L, 0L)"
            for rule in self.within(*scopes)
        ]
        return expr(" | ".join(["0L", *bit_exprs]))

    def breaks(self, *rules: Rule) -> Column:
        """Return whether ``FAULTS`` records a violation of any of the given rules."""
        return expr(f"({FAULTS} & {self.mask(*rules)}L) != 0")

    def violations(self) -> Column:
        """Format ``FAULTS`` as rule codes, such as ``V2,V9,V10``; empty for a valid reading."""
        return concat_ws(
            ",", *[when(self.breaks(rule), rule.code) for rule in self.rules]
        )


def _double_literal(value: float) -> str:
    return f"DOUBLE('{float(value)}')"


def _null_or_outside(column: str, valid_range: tuple[float, float]) -> str:
    low, high = valid_range
    return f"{column} IS NULL OR {column} < {_double_literal(low)} OR {column} > {_double_literal(high)}"


STANDARD_RULES = RuleSet.standard()
