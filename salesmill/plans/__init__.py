"""Stages that build and maintain the lake layers, and the pipeline that orchestrates them."""
