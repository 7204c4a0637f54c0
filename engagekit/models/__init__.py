"""Engagement models: a global forest and one small forest per brand."""
