"""Small transducers that tell how a word is meant in its clause.

Each transducer reads one symbol per word and writes one.  An opening symbol, such
as a negation, changes certain symbols that follow within so many words, and the
end of a sentence closes it again.  Composed, they read a sentence once from right
to left and once from left to right.
"""

from __future__ import annotations

from dataclasses import dataclass

#: Symbols of the input: any other word, sentence end, target, negation, reported speech, harm, insult;
#: and of the output: aimed at someone, negated, reported.
OTHER, END, TARGET, NEGATION, REPORT, HARM, PLAIN, AIMED, NEGATED, REPORTED = ".|TNRHXADQ"
SYMBOLS = ".|TNRHXADQ"


@dataclass(frozen=True)
class Transducer:
    """``steps[state][symbol]`` is the next state and the symbol written; reading starts in state 0."""

    steps: tuple[dict[str, tuple[int, str]], ...]

    def read(self, symbols: str) -> str:
        state, written = 0, []
        for symbol in symbols:
            state, symbol = self.steps[state][symbol]
            written.append(symbol)
        return "".join(written)


def within(opener: str, words: int, change: dict[str, str]) -> Transducer:
    """Change symbols up to ``words`` words after ``opener`` in the same sentence; the state is how many are left."""
    def step(left: int, symbol: str) -> tuple[int, str]:
        if symbol == END:
            return 0, symbol
        return (words if symbol == opener else max(0, left - 1)), change.get(symbol, symbol) if left else symbol
    return Transducer(tuple({s: step(left, s) for s in SYMBOLS} for left in range(words + 1)))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that writes what ``second`` makes of the output of ``first``."""
    states, steps = {(0, 0): 0}, []
    for a, b in (pairs := [(0, 0)]):
        row = {}
        for symbol in SYMBOLS:
            next_a, between = first.steps[a][symbol]
            next_b, written = second.steps[b][between]
            if (next_a, next_b) not in states:
                states[next_a, next_b] = len(states)
                pairs.append((next_a, next_b))
            row[symbol] = states[next_a, next_b], written
        steps.append(row)
    return Transducer(tuple(steps))


#: Right to left: "zounds, you", and harm done to someone, which alone is no threat.
BACKWARD = compose(within(TARGET, 5, {PLAIN: AIMED}), within(TARGET, 4, {HARM: AIMED}))
#: Left to right: "you zounds", "not a zounds", "they said zounds".
FORWARD = compose(compose(within(TARGET, 5, {PLAIN: AIMED}), within(NEGATION, 4, {PLAIN: NEGATED, AIMED: NEGATED})),
                  within(REPORT, 6, {PLAIN: REPORTED, AIMED: REPORTED, NEGATED: REPORTED}))


def meanings(symbols: str) -> str:
    """How each insult and threat of a text is meant; other symbols stay."""
    return FORWARD.read(BACKWARD.read(symbols[::-1])[::-1])
