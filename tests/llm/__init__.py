"""Tests for the training-data operators. All texts, chats and credentials are synthetic."""
