"""Tests for the corpus operators. All texts, chats, pages and URLs are synthetic."""
