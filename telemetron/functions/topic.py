"""Sparkplug topic handling: spBv1.0/GROUP/MESSAGE_TYPE/EDGE_NODE[/DEVICE]."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_PARTS = ("namespace", "group_name", "message_type", "edge_node", "device")


def topic_part(topic: Column, index: int) -> Column:
    """0-based '/'-separated part of a topic; null (not '') when absent."""
    return F.get(F.split(topic, "/"), index)


def topic_parts(topic: Column) -> list[Column]:
    """The five named parts of a topic; parts after the fifth are ignored."""
    return [topic_part(topic, i).alias(name) for i, name in enumerate(TOPIC_PARTS)]


def group_of(topic: Column) -> Column:
    """The Sparkplug group: the second part of the topic."""
    return topic_part(topic, 1)
