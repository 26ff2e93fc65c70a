"""Readers that turn raw tables into clean, typed inputs."""
