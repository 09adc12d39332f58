"""Pattern grammar for detecting abusive clauses, composed of five finite-state transducers over word classes.

The first two emit a :class:`Match` in place of the token that completes an insult or a threat. The other three
detect its target, negation and reported speech, and scale its weight. All five reset at sentence boundaries.
Because attribution can follow a quotation, a sixth transducer first scans each line in reverse.
"""

from functools import reduce
from typing import NamedTuple

from tallylake.llm.transducers import Arc, Transducer

# English words and punctuation by their role in a clause. Tokens split on apostrophes: "you're" is "you", "re".
WORD_CLASSES = {
    "line": ["\n"],
    "end": [*".!?;。"],
    "pause": [*",:"],
    "quote": [*'"“”„«»'],
    "contrast": "but however yet although".split(),
    "self": "i we".split(),
    "person": "you your yours yourself yourselves u he him his she her they them their".split(),
    "link": (
        "am is are was were be being m re s a an the that so such just all to like look sound of piece bunch"
    ).split(),
    "intensifier": "absolute complete damn fucking really total totally utter utterly very".split(),
    "not": "not no never t nobody neither nor hardly".split(),
    "think": "think believe feel mean suppose consider find say saying call calling".split(),
    "intent": "will ll shall gonna going should must hope want wanna deserve deserves go".split(),
    "say": "said says told tells called calls wrote writes shouted yelled claimed claims quoted reported".split(),
    "harm": "kill murder hurt stab shoot strangle beat punch burn destroy hang torture".split(),
    "suffer": "die suffer rot bleed killed shot hanged".split(),
    "insult": (
        "asshole bastard bitch cretin dumb dumbass fool fools idiot idiots idiotic imbecile jerk loser losers "
        "moron morons pathetic scum scumbag stupid worthless"
    ).split(),
}
# "citation" is a synthetic symbol that replaces the opening quote of a quotation with a trailing attribution.
ALPHABET = ("word", *WORD_CLASSES, "citation")
CLAUSE_ENDS = ("line", "end", "pause", "contrast")
# A line can match only if it contains one of these word classes.
TRIGGERS = ("insult", "harm", "suffer")

_FILLERS = ("link", "intensifier")
_SENTENCE_ENDS = ("line", "end")


class Match(NamedTuple):
    kind: str
    traits: tuple[str, ...] = ()

    def being(self, trait: str) -> "Match":
        return Match(self.kind, (trait, *self.traits))

    def __str__(self) -> str:
        return " ".join((*self.traits, self.kind))


Symbol = str | Match


def _insult_transition(state: str, symbol: Symbol) -> Arc:
    """Match an insult, with a higher weight after an intensifier ("utter fool")."""
    if symbol == "insult":
        return Arc("idle", Match("insult"), 1.5 if state == "intensified" else 1.0)
    return Arc("intensified" if symbol == "intensifier" else "idle", symbol)


def _threat_transition(state: str, symbol: Symbol) -> Arc:
    """Match a threat: intent to harm someone ("will hurt you") or a wish for suffering ("should die")."""
    if symbol == "intent":
        return Arc("intending", symbol)
    if state == "intending" and symbol == "harm":
        return Arc("harming", symbol)
    if state == "intending" and symbol == "suffer":
        return Arc("idle", Match("threat"), 1.5)
    if state == "harming" and symbol == "person":
        return Arc("idle", Match("threat", ("aimed",)), 1.5)
    keep_state = symbol in _FILLERS or (
        state == "intending" and symbol in ("not", "person")
    )
    return Arc(state if keep_state else "idle", symbol)


def _target_transition(state: str, symbol: Symbol) -> Arc:
    """Upweight matches that target a person ("you are a fool") and heavily downweight untargeted threats."""
    if isinstance(symbol, Match):
        if "aimed" in symbol.traits:
            return Arc("addressing", symbol, 3.0)
        if state == "addressing":
            return Arc(state, symbol.being("aimed"), 3.0)
        return Arc(state, symbol, 0.1 if symbol.kind == "threat" else 1.0)
    if symbol == "person":
        return Arc("addressing", symbol)
    return Arc(state if symbol in (*_FILLERS, "not", "intent") else "idle", symbol)


def _negation_transition(state: str, symbol: Symbol) -> Arc:
    """Heavily downweight negated matches ("not a fool", "I don't think you are a fool")."""
    if isinstance(symbol, Match) and state != "idle":
        return Arc("denying", symbol.being("negated"), 0.05)
    if symbol == "not":
        return Arc("denying" if state == "idle" else "idle", symbol)
    if (state, symbol) == ("denying", "think"):
        return Arc("doubting", symbol)
    if (state, symbol) == ("doubting", "person"):
        return Arc("denying", symbol)
    return Arc(state if symbol in (*_FILLERS, "intent", "harm") else "idle", symbol)


def _reported_speech_transition(state: str, symbol: Symbol) -> Arc:
    """Downweight matches in speech attributed to others, up to a closing quote, a "but" or the end of the sentence."""
    if symbol == "citation":
        return Arc("quoting", symbol)
    if state in ("reporting", "quoting"):
        if isinstance(symbol, Match):
            return Arc(state, symbol.being("reported"), 0.15)
        if symbol == "quote":
            return Arc("quoting" if state == "reporting" else "idle", symbol)
        should_reset = symbol in _SENTENCE_ENDS or (state, symbol) == (
            "reporting",
            "contrast",
        )
        return Arc("idle" if should_reset else state, symbol)
    if symbol == "say" and state != "speaking":
        return Arc("reporting", symbol)
    return Arc("speaking" if symbol == "self" else "idle", symbol)


def _attribution_transition(state: str, symbol: str) -> Arc:
    """Match a trailing attribution right to left: third-party speech verb, closing quote, punctuation, opening quote."""
    if state == "idle" or symbol == "line":
        return Arc("ascribing" if symbol == "say" else "idle", symbol)
    if state == "ascribing":
        should_reset = symbol in ("self", "end", "contrast")
        return Arc(
            "closing" if symbol == "quote" else "idle" if should_reset else state,
            symbol,
        )
    if symbol == "quote":
        return Arc("idle", "citation")
    if symbol == "end":
        return Arc(state if state == "closing" else "idle", symbol)
    return Arc("quoted", symbol)


def attribution_grammar() -> Transducer:
    """Build the transducer that reads word classes in reverse and emits the symbols for :func:`abuse_grammar`."""
    return Transducer("idle", _attribution_transition)


def abuse_grammar() -> Transducer:
    stages = (
        Transducer("idle", transition)
        for transition in (
            _insult_transition,
            _threat_transition,
            _target_transition,
            _negation_transition,
            _reported_speech_transition,
        )
    )
    return reduce(Transducer.then, stages)
