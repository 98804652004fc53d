"""Loads that apply operators to stored tables. Every load supports both lake and database targets."""
