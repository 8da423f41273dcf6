"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers over word classes.

The first two mark candidate attacks (insults and threats). The other three tag and weight each candidate according to
whether it is targeted, negated or reported speech. A clause's score is the weight of its best parse.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from tillhouse.llm.transducers import Arc, Transducer
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# English lexicon by word class. "link" words connect parts of a pattern and do not count towards their distance.
WORD_CLASSES = {
    "insult": """asshole bastard bitch clown clowns coward creep cretin disgusting dumb dumbass fool fools idiot idiotic
        idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin worthless""",
    "harm": "beat hang hurt kill murder punch shoot stab strangle torture",
    "intent": "going gonna i'll shall should wanna want we'll will",
    "person": "he he's her him she she's them they they're you you're your",
    "self": "yourself yourselves",
    "negation": "ain't aren't can't didn't doesn't don't isn't never nobody nor not wasn't weren't won't wouldn't",
    "report": "alleged called claimed claims quoted reported said says shouted testified told tweeted wrote",
    "contrast": "but however yet",
    "link": "a absolute all am an are be complete is just really so such to total utter very was were",
    "quote": '" “ ” „ « »',
}
WORD_TO_CLASS = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}

_TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'[^\W_]+)*|["“”„«»]""")
_LINE_PATTERN = re.compile(r"[^\n]+")
_CLAUSE_PATTERN = re.compile(r"[^.!?;\s][^.!?;]*")
# Maximum number of content words between an attack and its target, and between a negation and the attack.
_TARGET_REACH, _NEGATION_REACH = 2, 1


class Clause(NamedTuple):
    """A matched clause: its span in code points, and the tags and weight of its best parse."""

    start: int
    end: int
    reading: str
    weight: float


@dataclass(frozen=True)
class Grammar:
    """A clause scorer. ``cues`` maps extra insults to weights; the other fields scale attacks with matching tags."""

    cues: Mapping[str, float] = field(default_factory=dict)
    untargeted_insult: float = 0.2
    untargeted_threat: float = 0.1
    negated: float = 0.1
    reported: float = 0.15

    @property
    def untargeted(self) -> dict[str, float]:
        """Weights of untargeted attacks by type. Two insults score the same in one clause as in separate clauses."""
        double_insult_weight = 1 - (1 - self.untargeted_insult) ** 2
        return {
            "insult": self.untargeted_insult,
            "insult+heaped": double_insult_weight,
            "threat": self.untargeted_threat,
        }

    @cached_property
    def _machine(self) -> Transducer:
        target_transducer = _build_target_transducer(self.untargeted)
        return (
            _build_insult_transducer()
            .then(_build_threat_transducer())
            .then(target_transducer)
            .then(_build_negation_transducer(self.negated))
            .then(_build_reported_speech_transducer(self.reported))
        )

    @cached_property
    def _triggers(self) -> frozenset[str]:
        return frozenset(
            [*self.cues, *WORD_CLASSES["insult"].split(), *WORD_CLASSES["harm"].split()]
        )

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield every clause the grammar accepts. A quotation may span several clauses, up to the end of its line."""
        for line in _LINE_PATTERN.finditer(text):
            if self._may_attack(tokens(line[0])):
                quote_count = 0
                for clause in _CLAUSE_PATTERN.finditer(text, *line.span()):
                    words = tokens(clause[0])
                    if self._may_attack(words) and (
                        best := self._heaviest_reading(
                            ['"'] * (quote_count % 2) + words
                        )
                    ):
                        yield Clause(*clause.span(), "+".join(best[1]), best[0])
                    quote_count += sum(
                        WORD_TO_CLASS.get(word) == "quote" for word in words
                    )

    def _may_attack(self, words: list[str]) -> bool:
        return not self._triggers.isdisjoint(words)

    def _classify(self, word: str) -> tuple[str, float]:
        if word in WORD_TO_CLASS:
            return WORD_TO_CLASS[word], 1.0
        return ("insult", self.cues[word]) if word in self.cues else ("other", 1.0)

    def _heaviest_reading(
        self, words: list[str]
    ) -> tuple[float, tuple[str, ...]] | None:
        """Run a Viterbi search, keeping only the highest-weight path to each state and that path's attack tags."""
        paths = {self._machine.start: (1.0, ())}
        for symbol, word_weight in map(self._classify, words):
            next_paths = {}
            for state, (weight, attack) in paths.items():
                for arc in self._machine.arcs(state, symbol):
                    next_weight = (
                        weight
                        * arc.weight
                        * (1.0 if arc.output == "link" else word_weight)
                    )
                    path = (
                        next_weight,
                        arc.output if _is_attack(arc.output) else attack,
                    )
                    next_paths[arc.state] = max(path, next_paths.get(arc.state, path))
            paths = next_paths
        return max(
            (path for state, path in paths.items() if self._machine.is_final(state)),
            default=None,
        )


def tokens(text: str) -> list[str]:
    """Tokenize text into lowercase words and quotation marks."""
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def _is_attack(symbol: str | tuple) -> bool:
    """Check whether a transducer symbol is an attack (a tuple of tags) rather than a word class name."""
    return isinstance(symbol, tuple)


def _build_insult_transducer() -> Transducer:
    """Build a transducer that marks each insult as the attack, stacks it with a later one, or skips it as a link."""

    def step(has_prior_insult: bool, symbol: str) -> Iterable[Arc]:
        if symbol != "insult":
            return [Arc(symbol, has_prior_insult)]
        attack = ("insult", "heaped") if has_prior_insult else ("insult",)
        return [Arc(attack, False), Arc(symbol, True), Arc("link", has_prior_insult)]

    return Transducer(False, step)


def _build_threat_transducer() -> Transducer:
    """Build a transducer that marks harm verbs as threats after stated intent ("will hurt") or in calls to self-harm."""

    def step(state: str, symbol: str | tuple) -> Iterable[Arc]:
        if state == "awaiting self" and symbol != "self":
            return
        if symbol == "harm":
            yield Arc(("threat",), "idle" if state == "intending" else "awaiting self")
        has_intent = symbol == "intent" or (
            state == "intending" and symbol in ("link", "negation")
        )
        yield Arc(symbol, "intending" if has_intent else "idle")

    return Transducer("idle", step, lambda state: state != "awaiting self")


def _build_target_transducer(untargeted_weights: Mapping[str, float]) -> Transducer:
    """Build a transducer that accepts exactly one attack, at full weight if a person is mentioned nearby."""

    def step(state: tuple[str, int], symbol: str | tuple) -> Iterable[Arc]:
        phase, scope_left = state
        if _is_attack(symbol):
            if phase == "before":
                yield Arc(
                    (*symbol, "targeted"),
                    ("after", 0) if scope_left else ("awaiting", _TARGET_REACH + 1),
                )
                yield Arc(
                    (*symbol, "untargeted"),
                    ("after", 0),
                    untargeted_weights["+".join(symbol)],
                )
        elif symbol in ("person", "self"):
            yield Arc(
                symbol,
                ("before", _TARGET_REACH + 1) if phase == "before" else ("after", 0),
            )
        else:
            scope_left = (
                0 if symbol == "contrast" else max(0, scope_left - (symbol == "other"))
            )
            if scope_left or phase != "awaiting":
                yield Arc(symbol, (phase, scope_left))

    return Transducer(("before", 0), step, lambda state: state[0] == "after")


def _build_negation_transducer(weight: float) -> Transducer:
    """Build a transducer that tags negated attacks.

    A negation's scope is the next few words, up to a contrast word. A second negation within that scope cancels it.
    """

    def step(scope_left: int, symbol: str | tuple) -> Iterable[Arc]:
        if _is_attack(symbol) and scope_left:
            return [Arc((*symbol, "negated"), scope_left, weight)]
        if symbol == "negation":
            return [Arc(symbol, 0 if scope_left else _NEGATION_REACH + 1)]
        return [
            Arc(
                symbol,
                0 if symbol == "contrast" else max(0, scope_left - (symbol == "other")),
            )
        ]

    return Transducer(0, step)


def _build_reported_speech_transducer(weight: float) -> Transducer:
    """Build a transducer that tags attacks as reported inside quotes, or from a reporting verb to a contrast word."""

    def step(state: tuple[bool, bool], symbol: str | tuple) -> Iterable[Arc]:
        is_quoted, is_reported = state
        if _is_attack(symbol) and (is_quoted or is_reported):
            return [Arc((*symbol, "reported"), state, weight)]
        is_reported = symbol == "report" or (is_reported and symbol != "contrast")
        return [Arc(symbol, (is_quoted != (symbol == "quote"), is_reported))]

    return Transducer((False, False), step)
