"""Tests for the corpus operators. All texts, pages and dialogues are synthetic."""
