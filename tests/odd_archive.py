"""Generate a small archive of edge cases. All names and corrupted text are synthetic test data."""

import random
from datetime import datetime, timedelta

from tests.support import Event, render

_BOSSES = ["Warden", "Stone-Warden", "Or'un, the Deep", None]
_GUILDS = (
    ["Ana-Realm", "ana-Realm", "Bo-Realm ", "Warden-Realm"],
    [
        "Ésa-Över-Nord",
        "Глеб-Realm",
        "霜-",
        "Di, the Tall-Realm",
        "😀-Realm",
        "Ａ-Realm",
    ],
)
_OTHER_UNITS = ["Wolf", "Shade of Warden", "", None]
_SPELLS = [
    "Strike",
    "Strike ",
    "strike",
    "Slash, Deep",
    "BIG_HEAL",
    "NO_SPELL_DAMAGE",
    "霜の針",
]
_OTHER_EVENT_TYPES = [
    "SPELL_TICK_DAMAGE",
    "SPELL_DAMAGE_ECHO",
    "SWING_DAMAGE",
    "spell_damage",
    "SPELL_HEAL_ECHO",
    "spell_heal",
    "SELFHEAL",
    "LEECH_HEAL_DAMAGE",
    "AURA_GAINED",
    "UNIT_DOWN",
]
_AMOUNTS = [None, 0, -40, 100, 100, 100, 250, 777, 2_000_000_000]
_CLOCK_STEPS_MS = [0, 0, 1, 0.25, 120, 333, 500, 1_000, 1_000, -700]
_BOM = "\N{BYTE ORDER MARK}"
_HEADER = ",".join(f"c{index}" for index in range(26))
_BAD_AMOUNTS = [
    "nil",
    "1.5",
    "1e3",
    "0x1F",
    " 7",
    "+7",
    "-",
    "007",
    "9223372036854775808",
    "٣",
]
_BAD_TIMESTAMPS = [
    "2/30 10:00:00.000  ",
    "2/29 10:00:00.000  ",
    "13/1 10:00:00.000  ",
    "0/1 10:00:00.000  ",
    "1/5 24:00:00.000  ",
    "1/5 10:00:60.000  ",
    "1/5 10:00:00  ",
    "1/5 10:00:00.000 ",
    "01/05 10:00:00.000   ",
]

# Logs start just before midnight, year end, the end of a leap day, and both DST transitions.
_START_TIMES = [
    datetime(2023, 11, 30, 23, 59, 20),
    datetime(2023, 12, 31, 23, 59, 10),
    datetime(2024, 2, 29, 23, 59, 30),
    datetime(2024, 3, 10, 1, 59, 30),
    datetime(2023, 11, 5, 1, 59, 30),
]

# Step codes: S = encounter start, E = encounter end, f = combat events, b = clock jumps back 25 s,
# z = combat events with identical timestamps, j = clock jumps forward 10 hours.
_SCENARIOS = ["fSffEfSfE", "SfSfEfEfSf", "EfSfEbSfESE", "SfzfESbEfSfE", "SfjfE"]


def _random_event(
    rng: random.Random, ts: datetime, boss, guild, cast_counts: dict[str, int]
) -> Event:
    player = rng.choice(guild[:3])
    target = rng.choice(guild)
    amount = rng.choice(_AMOUNTS)
    draw = rng.random()
    if draw < 0.6:
        cast_counts[player] = cast_counts.get(player, 0) + 1
        rotation_spell = _SPELLS[cast_counts[player] % (guild.index(player) + 1)]
        spell = rotation_spell if rng.random() < 0.9 else rng.choice([*_SPELLS, None])
        return Event(ts, "SPELL_DAMAGE", player, boss, spell, amount)
    if draw < 0.7:
        return Event(ts, "SPELL_HEAL", rng.choice(guild), target, "Mend", amount)
    if draw < 0.8:
        return Event(ts, "SPELL_DAMAGE", boss, target, "Smash", amount)
    actor, target = rng.choices([*guild, *_OTHER_UNITS, boss], k=2)
    return Event(
        ts,
        rng.choice(_OTHER_EVENT_TYPES),
        actor,
        target,
        rng.choice([*_SPELLS, None]),
        amount,
    )


def _generate_events(
    rng: random.Random, ts: datetime, scenario: str, guild: list[str]
) -> list[Event]:
    events, cast_counts, boss = [], {}, None
    for step in scenario:
        if step == "S":
            boss = rng.choice(_BOSSES)
            events.append(
                Event(ts, rng.choice(["ENCOUNTER_START", "X_ENCOUNTER_START"]), boss)
            )
        elif step == "E":
            events.append(Event(ts, "ENCOUNTER_END", rng.choice(_BOSSES)))
            ts += timedelta(seconds=10)
        elif step == "b":
            ts -= timedelta(seconds=25)
        elif step == "j":
            ts += timedelta(hours=10)
        else:
            for _ in range(90):
                ts += timedelta(
                    milliseconds=0 if step == "z" else rng.choice(_CLOCK_STEPS_MS)
                )
                events.append(_random_event(rng, ts, boss, guild, cast_counts))
    return events


def _generate_logs(rng: random.Random) -> list[list[Event]]:
    logs = [
        _generate_events(rng, start_ts, scenario, _GUILDS[index % 2])
        for index, (start_ts, scenario) in enumerate(zip(_START_TIMES, _SCENARIOS))
    ]
    for skew_seconds in (5, 8):
        logs.append(
            [
                event._replace(ts=event.ts + timedelta(seconds=skew_seconds))
                for event in logs[0]
            ]
        )
    return [*logs, _generate_events(rng, _START_TIMES[0], "f", _GUILDS[1])]


def _corrupt_line(rng: random.Random, line: str) -> str | None:
    if rng.random() < 0.85 or "ENCOUNTER" in line:
        return line
    first_field, _, rest = line.partition(",")
    return rng.choice(
        [
            None,
            "",
            "  ",
            _HEADER,
            "-- junk --",
            line[: rng.randrange(len(line))],
            line[: line.find('"') + 1],
            f'"{first_field}",{rest}',
            f"{line},1,2,3,{'x' * 300}",
            f"{line.rpartition(',')[0]},{rng.choice(_BAD_AMOUNTS)}",
            rng.choice(_BAD_TIMESTAMPS) + line.partition("  ")[2],
        ]
    )


def _simulate_delivery(
    rng: random.Random, logs: list[list[Event]], to_fields
) -> list[tuple]:
    """Return rows as a collector receives them: out of order, with gaps, delays and duplicates."""
    rows = []
    for log_id, events in enumerate(logs, -1):
        line_no = -20 if log_id == 1 else 0
        for position, event in enumerate(events):
            delay = rng.choices([2, 4_000, 40 * 86_400], [90, 5, 5])[0]
            row = (
                log_id,
                line_no,
                *to_fields(event),
                event.ts + timedelta(seconds=delay),
            )
            rows += [row] * rng.choices([1, 2, 7], [93, 6, 1])[0]
            line_no += rng.choices([1, 3, 1_000], [96, 3, 1])[0] if log_id % 2 else 1
            if (log_id, position) == (2, 100):
                line_no += 10**12
    rng.shuffle(rows)
    return rows


def _generate_uploads(rng: random.Random, logs: list[list[Event]]) -> list[tuple]:
    uploads = [(90, None), (90, ""), (91, _HEADER), (92, _BOM), (93, "\n\n")]
    for log_id, events in enumerate(logs[:5] + logs[-1:]):
        lines = [_corrupt_line(rng, render(event)) or "" for event in events]
        line_ending = ["\n", "\r\n", "\r"][log_id % 3]
        prefix = ["", _BOM, _HEADER + line_ending, _BOM + _HEADER + line_ending][
            log_id % 4
        ]
        text = prefix + line_ending.join(lines) + line_ending * (log_id % 2)
        uploads.append((log_id, text))
        if log_id % 3 == 0:
            uploads += [(log_id, text), (log_id, text[: len(text) * 3 // 4])]
    recorders = ["Ana-Realm", "Ésa-Över-Nord", "Realm", "Realm", "", None]
    return [
        (
            file_id,
            log_id,
            "log.txt",
            rng.choice(recorders),
            rng.choice(_START_TIMES),
            text,
        )
        for file_id, (log_id, text) in enumerate(uploads, -7)
    ]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every archive table, keyed by table name."""
    rng = random.Random(seed)
    logs = _generate_logs(rng)
    terms = [
        "Ana-Realm",
        "Ana-Realm",
        "ANA",
        "b",
        "_HEAL",
        "%",
        ".*",
        "'",
        "\\",
        "霜",
        "  ",
        "",
    ]
    name_fragments = [
        "ANA",
        "realm",
        "realm",
        "ÖVER",
        "глеб",
        " Bo",
        "warden",
        "_",
        "%",
        "",
    ]
    return {
        "combat_events": _simulate_delivery(rng, logs, tuple),
        "log_lines": _simulate_delivery(
            rng, logs, lambda event: [_corrupt_line(rng, render(event))]
        ),
        "log_files": _generate_uploads(rng, logs),
        "search_terms": list(enumerate([*terms, None], -1)),
        "watched_names": list(enumerate([*name_fragments, None], -1)),
        "player_labels": [
            (actor, rng.choice(["brawler", "caster", None]), rng.choice(_START_TIMES))
            for actor in [*_GUILDS[0], *_GUILDS[1], "Nobody-Realm"] * 2
        ],
    }
