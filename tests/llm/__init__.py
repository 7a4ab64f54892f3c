"""Tests for the corpus operators. All texts, pages, chats and data corruption are synthetic."""
