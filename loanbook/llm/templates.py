"""Compile text templates in SPDX-style markup to word-level automata.

    <<beginOptional>> ... <<endOptional>>    optional section, which may be nested
    <<var;name="who";match="you|the user">>  one of several alternatives
    <<var;name="holder";match=".{1,12}">>    any 1 to 12 words

All other text is required. Matching ignores ASCII case, punctuation and whitespace.
"""

import re
from collections import defaultdict
from collections.abc import Iterable

from loanbook.llm.expressions import ALPHANUMERIC_WORD

MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
VARIABLE_PATTERN = re.compile(r'var;.*?match="(.*)"', re.DOTALL)
WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
WORD_PATTERN = re.compile(ALPHANUMERIC_WORD.encode())

ANY_WORD, NO_WORD = b"*", b""


class Automaton:
    """A nondeterministic finite automaton (NFA). It is acyclic, so match length is bounded."""

    def __init__(self, markup: str):
        self._moves: list[dict[bytes, list[int]]] = []
        state, optional_stack = self._new_state(), []
        for index, part in enumerate(MARKUP_PATTERN.split(markup)):
            if index % 2 == 0:
                state = self._wording(state, part)
            elif part == "beginOptional":
                optional_stack.append(state)
            elif part == "endOptional" and optional_stack:
                state = self._merge([state, optional_stack.pop()])
            elif variable_match := VARIABLE_PATTERN.fullmatch(part):
                state = self._replaceable(state, variable_match[1])
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack:
            raise ValueError("an optional region is not closed")
        self._final = state
        self._start = self._reachable([0])

    def longest_match(self, words: Iterable[bytes]) -> int:
        """Return the length of the longest prefix of `words` that matches, or 0 if none does."""
        states, longest = self._start, 0
        for length, word in enumerate(words, 1):
            states = self._step(states, word)
            if not states:
                break
            if self._final in states:
                longest = length
        return longest

    def openings(self) -> set[tuple[bytes, bytes]]:
        """Return all word bigrams that can start a match."""
        bigrams = set()
        for first in self._expected(self._start):
            states = self._step(self._start, first)
            next_words = self._expected(states)
            if self._final in states or ANY_WORD in {first, *next_words}:
                raise ValueError(
                    "every match of a template must begin with two fixed words"
                )
            bigrams.update((first, second) for second in next_words)
        return bigrams

    def _expected(self, states: set[int]) -> set[bytes]:
        return {word for state in states for word in self._moves[state]} - {NO_WORD}

    def _step(self, states: set[int], word: bytes) -> set[int]:
        transitions = (
            self._moves[state].get(key, ())
            for state in states
            for key in (word, ANY_WORD)
        )
        return self._reachable(
            [target for targets in transitions for target in targets]
        )

    def _reachable(self, pending: list[int]) -> set[int]:
        states = set()
        while pending:
            if (state := pending.pop()) not in states:
                states.add(state)
                pending += self._moves[state].get(NO_WORD, ())
        return states

    def _new_state(self) -> int:
        self._moves.append(defaultdict(list))
        return len(self._moves) - 1

    def _follow(self, state: int, word: bytes) -> int:
        target = self._new_state()
        self._moves[state][word].append(target)
        return target

    def _merge(self, states: list[int]) -> int:
        target = self._new_state()
        for state in states:
            self._moves[state][NO_WORD].append(target)
        return target

    def _wording(self, state: int, text: str) -> int:
        for word in WORD_PATTERN.findall(text.encode().lower()):
            state = self._follow(state, word)
        return state

    def _replaceable(self, state: int, pattern: str) -> int:
        wildcard_match = WILDCARD_PATTERN.fullmatch(pattern)
        if not wildcard_match:
            return self._merge(
                [self._wording(state, choice) for choice in pattern.split("|")]
            )
        wildcard_states = [state]
        for _ in range(int(wildcard_match[2])):
            wildcard_states.append(self._follow(wildcard_states[-1], ANY_WORD))
        return self._merge(wildcard_states[int(wildcard_match[1]) :])
