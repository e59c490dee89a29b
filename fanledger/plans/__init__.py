"""Shared intermediate plans (marts) that several jobs build on."""
