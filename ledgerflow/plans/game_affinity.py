"""Which games share players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage

BLOCK_GAMES = 256


def shared_counts(facts: DataFrame, block_games: int = BLOCK_GAMES) -> DataFrame:
    """Players common to each pair of games, ``game_a`` <= ``game_b``; a game with itself has all its players.

    Each player's set of games is cut into blocks, and equal pairs of blocks are counted before they
    are spread into pairs of games. So players with the same games cost one row, and a player of very
    many games is dealt over tasks instead of being expanded in one."""
    sets = facts.where("player_id is not null and game_id is not null").groupBy("player_id").agg(F.sort_array(F.collect_set("game_id")).alias("games"))
    blocks = sets.select(F.expr(f"transform(sequence(0, (size(games) - 1) div {block_games}), i -> slice(games, int(i * {block_games} + 1), {block_games}))").alias("blocks"))
    left = blocks.select("blocks", F.posexplode("blocks").alias("at", "left"))
    pairs = left.select("left", F.explode(F.expr("slice(blocks, at + 1, size(blocks) - at)")).alias("right"))
    counted = pairs.groupBy("left", "right").agg(F.count("*").alias("players"))
    games = counted.select("right", "players", F.explode("left").alias("game_a")).select("players", "game_a", F.explode("right").alias("game_b"))
    return games.where("game_a <= game_b").groupBy("game_a", "game_b").agg(F.sum("players").alias("shared_players"))


def game_affinity(facts: DataFrame) -> DataFrame:
    """One row per pair of games with a common player: their common players, all players of each, and
    the common share of all players of either."""
    counts = stage(shared_counts(facts), "shared-players")
    players = counts.where("game_a = game_b")
    return (
        counts.where("game_a < game_b")
        .join(players.select("game_a", F.col("shared_players").alias("players_a")), "game_a")
        .join(players.select("game_b", F.col("shared_players").alias("players_b")), "game_b")
        .select("game_a", "game_b", "shared_players", "players_a", "players_b", F.expr("shared_players / (players_a + players_b - shared_players)").alias("similarity"))
    )
