"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers.

A lexicon assigns each word a role. The transducers score the sequence of roles, so that
"you are an idiot" scores high, "you are not an idiot" and "she said he was an idiot" score
low, and "kill" scores zero unless it has a target.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import to_list_array, to_struct_array, expand_segments
from tillhouse.llm.transducers import Arc, ArcTable, Transducer
from tillhouse.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, encode_utf8

Role = IntEnum(
    "Role", "OTHER END FILLER TARGET NEGATION REPORT INTENT HARM INSULT THREAT", start=0
)

# Built-in lexicon by role, in English, German, French and Spanish. Additional insults are learned.
ROLE_WORDS = {
    Role.FILLER: """a an the am is are was were be re s t m to so such all just really very complete
        total little bist ist sind seid ein eine es est êtes un une eres sois una""",
    Role.TARGET: """you your yourself u he him she her they them du dich dir ihr euch tu te toi vous
        tú usted vosotros""",
    Role.NEGATION: """not never nobody hardly isn aren wasn weren don doesn didn won wouldn nicht
        nie kein keine pas jamais no nunca""",
    Role.REPORT: """said says wrote writes told quoted reported alleged claimed called shouted
        according sagte schrieb nannte dit écrit selon dijo escribió según""",
    Role.INTENT: "will ll shall gonna going should wanna werde werden vais allons voy vamos",
    Role.HARM: """kill murder shoot stab strangle hurt beat punch destroy töte erschieße tue tuerai
        mato mataré""",
    Role.INSULT: """idiot idiots moron morons imbecile cretin loser losers clown clowns fool jerk
        bastard scum scumbag trash vermin stupid dumb pathetic worthless disgusting dummkopf trottel
        abschaum abruti crétin imbécile idiota imbécil estúpido""",
}

CLAUSES_SCHEMA = (
    "n_words long, clauses array<struct<first_word:long,stop_word:long,weight:double>>"
)

_REPORTED = 0.15
_NEGATED = 0.1
_AIMED = 3.0
_PILED_UP = 1.5
_THREAT = 1.5
_ANNOUNCED_THREAT = 4.0
_CLAUSE_END_TABLE = bytes(code in b".!?;\n" for code in range(256))
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"


def _reported_speech(reported: bool, role: Role) -> Arc:
    """Down-weight the rest of a clause after a reported-speech marker."""
    next_state = role is Role.REPORT or (reported and role is not Role.END)
    return next_state, role, _REPORTED if reported else 1.0


def _negation(scope: Role | None, role: Role) -> Arc:
    """Down-weight a negated insult, or a negated harm verb and its target, skipping filler."""
    if role is Role.NEGATION:
        return role, Role.FILLER, 1.0
    if scope and role is Role.HARM:
        return role, role, _NEGATED
    next_state = scope if role in (Role.FILLER, Role.INTENT, Role.INSULT) else None
    return next_state, role, _NEGATED if scope else 1.0


def _target(aimed: bool, role: Role) -> Arc:
    """Up-weight insults that follow a target with only filler or other insults in between."""
    next_state = role is Role.TARGET or (aimed and role in (Role.FILLER, Role.INSULT))
    return next_state, role, _AIMED if aimed and role is Role.INSULT else 1.0


def _threat(heard: frozenset[Role], role: Role) -> Arc:
    """Emit a threat for a harm verb followed by a target, weighted higher if intent is stated."""
    if role is Role.TARGET and Role.HARM in heard:
        return (
            frozenset(),
            Role.THREAT,
            _ANNOUNCED_THREAT if Role.INTENT in heard else _THREAT,
        )
    if role in (Role.INTENT, Role.HARM):
        return heard | {role}, role, 1.0
    return heard if role is Role.FILLER else frozenset(), role, 1.0


def _insult(after_insult: bool, role: Role) -> Arc:
    """Up-weight consecutive insults and zero out every role except insults and threats."""
    if role is Role.INSULT:
        return True, role, _PILED_UP if after_insult else 1.0
    return False, role, float(role is Role.THREAT)


GRAMMAR = reduce(
    Transducer.then,
    [
        Transducer(False, _reported_speech),
        Transducer(None, _negation),
        Transducer(False, _target),
        Transducer(frozenset(), _threat),
        Transducer(False, _insult),
    ],
)


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts in any script into lowercase words, dropping punctuation."""
    valid = pa.array(
        [text.decode(errors="replace") for text in encode_utf8(texts)],
        pa.large_string(),
    )
    normalized = pc.replace_substring_regex(valid, _UNICODE_PUNCTUATION_PATTERN, " ")
    return TokenizedTexts(pc.utf8_lower(normalized), NOT_ALPHANUMERIC)


class ClauseMatcher:
    """Apply the grammar using the built-in lexicon and additional insults weighted from 0 to 1."""

    def __init__(self, insult_weights: Mapping[str, float]) -> None:
        lexicon = {
            word: (Role.INSULT, weight) for word, weight in insult_weights.items()
        }
        lexicon |= {
            word: (role, 1.0)
            for role, text in ROLE_WORDS.items()
            for word in text.split()
        }
        self.vocabulary = pa.array(
            [word.encode() for word in lexicon], pa.large_binary()
        )
        # Out-of-vocabulary words have id -1, which indexes the trailing Role.OTHER entry.
        self.roles, self.weights = map(
            np.array, zip(*lexicon.values(), (Role.OTHER, 1.0))
        )
        self.arcs = ArcTable(GRAMMAR, list(Role))

    def match(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and its clauses with a positive weight."""
        words = tokenize_lowercase(texts)
        ids = words.ids(self.vocabulary)
        roles = self.roles[ids]
        delimiters = np.flatnonzero(
            np.frombuffer(words.data.translate(_CLAUSE_END_TABLE), bool)
        )
        bounds = np.append(np.flatnonzero(words.opens_part(delimiters)), len(words))

        # Skip clauses without an insult or a harm verb: their weight is zero on every path.
        triggers = np.flatnonzero((roles == Role.INSULT) | (roles == Role.HARM))
        candidates = np.unique(np.searchsorted(bounds, triggers, "right") - 1)
        starts, stops = bounds[candidates], bounds[candidates + 1]
        clause_ids, offsets = expand_segments(stops - starts)
        positions = starts[clause_ids] + offsets
        slots = np.arange(len(clause_ids)) + clause_ids
        symbols = np.full(len(clause_ids) + len(candidates), Role.END)
        symbols[slots] = roles[positions]
        word_weights = self.arcs.run(symbols)[slots] * self.weights[ids[positions]]
        weights = np.bincount(clause_ids, word_weights, len(candidates)).astype(float)

        starts, stops, weights = (
            values[weights > 0] for values in (starts, stops, weights)
        )
        text_ids = words.text_of(starts)
        text_starts = words.bounds[text_ids]
        matches = to_struct_array(
            first_word=starts - text_starts,
            stop_word=stops - text_starts,
            weight=weights,
        )
        return to_struct_array(
            n_words=words.counts, clauses=to_list_array(text_ids, matches, len(texts))
        )
