"""Tests for the text operators. All texts, pages and chats are synthetic."""
