-- Users linked by a shared device or IP, followed to the first user of each chain.
WITH RECURSIVE e AS (SELECT uid, device, ip, event FROM @accepted_app_events x WHERE uid IS NOT NULL),
v AS (SELECT DISTINCT uid, 'd' || device AS thing FROM e WHERE device <> '' UNION SELECT DISTINCT uid, 'i' || ip FROM e WHERE ip <> ''),
r AS (SELECT DISTINCT uid, uid AS other FROM e
      UNION SELECT r.uid, b.uid FROM r JOIN v a ON a.uid = r.other JOIN v b ON b.thing = a.thing),
h AS (SELECT uid, MIN(other) AS household, COUNT(*) AS members FROM r GROUP BY uid),
n AS (SELECT household, COUNT(*) FILTER (WHERE event = 'startup') AS launches FROM e JOIN h ON h.uid = e.uid GROUP BY household)
SELECT uid, household, members, launches FROM h JOIN n USING (household)
